"""Map class names to the binary attack label."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.schema import NORMAL_CLASSES


def attack_label(
    class_name: Column | str, normal_classes: Sequence[str] = NORMAL_CLASSES
) -> Column:
    """Return 0.0 if the space-trimmed class name is in `normal_classes`, otherwise 1.0.

    Anything but an exact match counts as an attack, including nulls, case mismatches and tabs.
    """
    return F.when(F.trim(class_name).isin(*normal_classes), 0.0).otherwise(1.0)
