"""Connection record schemas and feature roles."""

from dataclasses import dataclass

# The 41 connection features and their types, in CSV field order.
FEATURE_TYPES = {
    "duration": "bigint",
    "protocol_type": "bigint",
    "service": "bigint",
    "flag": "bigint",
    "src_bytes": "bigint",
    "dst_bytes": "bigint",
    "land": "bigint",
    "wrong_fragment": "bigint",
    "urgent": "bigint",
    "hot": "bigint",
    "num_failed_logins": "bigint",
    "logged_in": "bigint",
    "num_compromised": "bigint",
    "root_shell": "bigint",
    "su_attempted": "bigint",
    "num_root": "bigint",
    "num_file_creations": "bigint",
    "num_shells": "bigint",
    "num_access_files": "bigint",
    "num_outbound_cmds": "bigint",
    "is_host_login": "bigint",
    "is_guest_login": "bigint",
    "count": "bigint",
    "srv_count": "bigint",
    "serror_rate": "double",
    "srv_serror_rate": "double",
    "rerror_rate": "double",
    "srv_rerror_rate": "double",
    "same_srv_rate": "double",
    "diff_srv_rate": "double",
    "srv_diff_host_rate": "double",
    "dst_host_count": "bigint",
    "dst_host_srv_count": "bigint",
    "dst_host_same_srv_rate": "double",
    "dst_host_diff_srv_rate": "double",
    "dst_host_same_src_port_rate": "double",
    "dst_host_srv_diff_host_rate": "double",
    "dst_host_serror_rate": "double",
    "dst_host_srv_serror_rate": "double",
    "dst_host_rerror_rate": "double",
    "dst_host_srv_rerror_rate": "double",
}
FEATURES = tuple(FEATURE_TYPES)
CATEGORICAL_FEATURES = ("protocol_type", "service", "flag")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Class labels for benign traffic; every other class is an attack.
NORMAL_CLASSES = ("normal", "normal.")

# Files with a declared schema store categorical features as integer codes.
DECLARED_TYPES = {**FEATURE_TYPES, "attack": "string"}
COLUMN_COUNT = len(DECLARED_TYPES)

# Schemaless files store categorical features as strings and use positional column names.
POSITIONAL_NAMES = {name: f"f{position}" for position, name in enumerate(FEATURES)}
POSITIONAL_TYPES = {
    **{
        POSITIONAL_NAMES[name]: "string" if name in CATEGORICAL_FEATURES else "double"
        for name in FEATURES
    },
    "class_label": "string",
}


@dataclass(frozen=True)
class FeatureRoles:
    """The numeric and categorical (one-hot encoded) input columns of a linear model."""

    numeric: tuple[str, ...]
    categories: tuple[str, ...] = ()


DECLARED_ROLES = FeatureRoles(NUMERIC_FEATURES, CATEGORICAL_FEATURES)
POSITIONAL_ROLES = FeatureRoles(
    tuple(POSITIONAL_NAMES[name] for name in NUMERIC_FEATURES),
    tuple(POSITIONAL_NAMES[name] for name in CATEGORICAL_FEATURES),
)
