"""Compaction merges files and preserves all rows, even when interrupted and rerun."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.rows import table, collect_sorted_tuples
from tickloom import schemas
from tickloom.errors import InvalidConfig, MissingInput
from tickloom.plans.archive import archive_news
from tickloom.sources import compaction
from tickloom.sources.compaction import compact_files

NULL_PARTITION = "code=__HIVE_DEFAULT_PARTITION__"


def write_partition_files(dataset: Path, sizes: dict[str, list[int]]) -> None:
    """Write one file per row count to each partition, with duplicates within and across files."""
    for partition, row_counts in sizes.items():
        (dataset / partition).mkdir(parents=True, exist_ok=True)
        for size in row_counts:
            rows = pa.table({"text": [[" é\n", "", None][n % 3] for n in range(size)]})
            pq.write_table(
                rows,
                dataset
                / partition
                / f"part-{len(list_parquet_files(dataset))}.parquet",
            )


def list_parquet_files(dataset: Path) -> set[Path]:
    return set(dataset.rglob("*.parquet"))


def read_row_counts(dataset: Path) -> Counter:
    contents = (
        (file.parent.name, pq.ParquetFile(file).read()["text"])
        for file in list_parquet_files(dataset)
    )
    return Counter(
        (partition, text) for partition, texts in contents for text in texts.to_pylist()
    )


def test_rewrites_only_uncompacted_partitions(spark, tmp_path):
    dataset = tmp_path / "a dataset"
    sizes = {
        "code=007": [2, 3],
        "code=a%2Fb": [1] * 9 + [16],
        NULL_PARTITION: [11],
        "code=fine": [9, 9, 9],
    }
    write_partition_files(dataset, sizes)
    row_counts = read_row_counts(dataset)
    unchanged_files = list_parquet_files(dataset / "code=fine")
    report = {row.code: row for row in compact_files(spark, str(dataset), 10).collect()}

    assert (
        read_row_counts(dataset) == row_counts
        and list_parquet_files(dataset / "code=fine") == unchanged_files
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in list_parquet_files(dataset))
        <= 10
    )
    assert tuple(report["007"]) == ("007", 2, 1, 5, 5)
    assert 3 <= report["a/b"].files_after <= 6 and 2 <= report[None].files_after <= 4
    assert sum(row.files_after for row in report.values()) == len(
        list_parquet_files(dataset)
    )
    assert list(tmp_path.iterdir()) == [dataset]
    compacted_files = list_parquet_files(dataset)
    compact_files(spark, str(dataset), 10)
    assert list_parquet_files(dataset) == compacted_files


@pytest.mark.parametrize("folders", [["code=a", "code=b"], ["."]])
def test_recovers_from_interrupted_publish_without_data_loss(
    spark, tmp_path, monkeypatch, folders
):
    dataset = tmp_path / "dataset"
    write_partition_files(dataset, dict.fromkeys(folders, [2, 4]))
    row_counts = read_row_counts(dataset)

    def interrupt_publish(*_):
        min(list_parquet_files(dataset / folders[0])).unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction, "_publish", interrupt_publish)
        compact_files(spark, str(dataset))
    pq.write_table(
        pa.table({"text": ["late"]}), dataset / folders[0] / "part-late.parquet"
    )
    compact_files(spark, str(dataset))
    assert read_row_counts(dataset) == row_counts + Counter(
        [((dataset / folders[0]).name, "late")]
    )
    assert len(list_parquet_files(dataset)) == len(folders)


def test_rejects_missing_dataset_and_partition_with_non_data_files(spark, tmp_path):
    with pytest.raises(MissingInput):
        compact_files(spark, str(tmp_path / "absent"))
    write_partition_files(tmp_path / "dataset", {"load_no=1": [1, 1]})
    (tmp_path / "dataset" / "load_no=1" / "_SUCCESS").touch()
    with pytest.raises(InvalidConfig, match="would lose _SUCCESS"):
        compact_files(spark, str(tmp_path / "dataset"))


def test_archive_files_do_not_mix_loads_or_months(spark, tmp_path):
    published_times = ["2023-01-31T23:30:00-05:00", "2023-01-05T00:00:00Z", "soon"]
    load_times = [datetime(2023, month, 28, 23, tzinfo=UTC) for month in (2, 3, 4)]
    rows = [
        {
            "ingest_seq": n,
            "ticker": "T",
            "published_utc": published_times[n % 3],
            "loaded_at": load_times[n // 9],
        }
        for n in range(27)
    ]
    archive_news(table(spark, schemas.RAW_NEWS, rows), str(tmp_path))
    for file in list_parquet_files(tmp_path):
        assert len(pq.ParquetFile(file).read()["loaded_at"].unique()) == 1
    month_counts = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)).groupBy("month").count()
    )
    assert month_counts == [("2023-01", 9), ("2023-02", 9), ("undated", 9)]
