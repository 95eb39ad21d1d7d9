import pytest

from flowtally import storage
from flowtally.frames import create_small_dataframe
from flowtally.jobs.word_totals import WordCountStore
from flowtally.sinks.keyed_table import KeyedTable, merge_by_sum
from tests.support import collect_rows

COUNTS_SCHEMA = "word string, count long"


@pytest.fixture
def one_word(spark):
    return create_small_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)


def test_marker_reads_per_batch_do_not_grow_with_table_history(
    spark, tmp_path, monkeypatch, one_word
):
    store = WordCountStore(spark, str(tmp_path))
    original_read_marker = storage.read_marker
    read_counts = []

    def read_marker_spy(*args):
        read_counts[-1] += 1
        return original_read_marker(*args)

    monkeypatch.setattr(storage, "read_marker", read_marker_spy)
    for day in range(7):
        read_counts.append(0)
        assert store.add(f"../march/{day}", one_word)
    assert read_counts[-1] == read_counts[2]
    assert not any(store.add(f"../march/{day}", one_word) for day in (6, 0))
    assert collect_rows(store.read()) == [("a", 7)]


def test_add_is_idempotent_without_batch_markers(spark, tmp_path, one_word):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, merge_by_sum(["word"]))
    for version, batch_id in enumerate(("monday", "tuesday")):
        table.upsert(version, one_word, batch_id)
    store = WordCountStore(spark, str(tmp_path))
    assert collect_rows(store.effect_of("monday")) == [("a", None, 1, 1)]
    assert not store.add("monday", one_word) and store.add("wednesday", one_word)
    assert collect_rows(store.effect_of("tuesday")) == [("a", 1, 1, 2)]
    with pytest.raises(KeyError):
        store.effect_of("sunday")
