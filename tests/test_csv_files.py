from __future__ import annotations

import bz2
import csv
import gzip
import random
import re
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, length, lpad, spark_partition_id

from deskloom.models import KeywordModel
from deskloom.operators import joins
from deskloom.plans import ingest, inputs, summarize
from deskloom.sources import folders
from deskloom.sources.csv_files import read_csv, write_csv
from deskloom.sources.store import Store
from tests.support import make_df, get_physical_plan, setting, collect_sorted

EXPORT_HEADER = (
    "row_no,ticket.id,text,new-category-1,new-category-2,new-department,old-category-2"
)


def make_edge_case_cells() -> list[tuple[str, str]]:
    """Generate pairs of synthetic cells from characters that CSV readers and writers often mishandle."""
    rng = random.Random(0)
    tokens = [
        "a",
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "😀",
        "\x00",
        "\u2028",
        "\ufeff",
    ]
    cells = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(6000)]
    return list(zip(cells[::2], cells[1::2]))


@pytest.mark.parametrize("quote_all", [False, True])
def test_csv_round_trip_preserves_cells(spark, output, quote_all):
    df = make_df(spark, "text string, summary string", make_edge_case_cells())
    write_csv(df, output, quote_all)
    assert collect_sorted(read_csv(spark, output)) == collect_sorted(df)


def test_crlf_file_preserves_embedded_newlines(spark, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    with (export_dir / "sheet [1] 100%.csv").open(
        "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows([("text", "summary"), *make_edge_case_cells()])
    assert collect_sorted(read_csv(spark, str(export_dir))) == sorted(
        make_edge_case_cells()
    )


def test_import_overwrites_previous_data_unless_file_is_malformed(
    spark, tmp_path, output
):
    export_path = tmp_path / "tickets.csv"
    for record in ("1,10,old,a,b,c,d", '2,,"n/a ",N/A,"",None,NULL'):
        export_path.write_text(f"{EXPORT_HEADER}\n{record}\n")
        ingest.import_tickets(spark, str(export_path), output)
    export_path.write_text(
        EXPORT_HEADER.replace("ticket.id,text", "text,ticket.id")
        + "\n3,hi,30,a,b,c,d\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        ingest.import_tickets(spark, str(export_path), output)
    export_path.write_text(f"{EXPORT_HEADER}\n3,30,hi,a,b,c,d\n4,40\n")
    with pytest.raises(Exception, match="tickets.csv: wrong_cell_count in record 2"):
        ingest.import_tickets(spark, str(export_path), output)
    assert collect_sorted(Store(spark, output).read("tickets")) == [
        (2, None, "n/a ", None, None, None, None)
    ]


def test_csv_rows_are_typed_and_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        "ticket.id,a.note\n" + "".join(f"{n},x\n" for n in range(50, 0, -1))
    )
    (tmp_path / "a.csv").write_text("ticket.id,a.note\n99,n/a\n")
    df = inputs.read_input(spark, str(tmp_path), "tickets")
    assert df.columns == ["ticket_id", "a.note", "row_no"]
    assert collect_sorted(df) == [
        *((n, "x", 52 - n) for n in range(1, 51)),
        (99, None, 1),
    ]


def test_accepts_float_formatted_ids_and_rejects_non_numeric_ids(spark, tmp_path):
    path = tmp_path / "results.csv"
    path.write_text("ticket.id,token_count\n5000000001.0,high\n,12.0\n")
    df = inputs.read_input(spark, str(path), "predictions")
    assert collect_sorted(df) == [(None, 12, 2), (5000000001, None, 1)]
    path.write_text("ticket.id,token_count\nT-17,12\n")
    with pytest.raises(Exception, match="ticket_id should be a bigint, not: T-17"):
        inputs.read_input(spark, str(path), "predictions")


def test_header_supports_bom_and_blank_duplicate_or_multiline_names(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_bytes('Level 1,,"two\nlines",level 1\r\na,b,c,d\r\n'.encode("utf-8-sig"))
    df = read_csv(spark, str(path))
    assert (df.columns, collect_sorted(df)) == (
        ["level_1", "_c1", "two\nlines", "_c3"],
        [tuple("abcd")],
    )


def test_skips_blank_lines_before_header(spark, tmp_path):
    path = tmp_path / "late.csv"
    path.write_bytes(b"\r\n" * 300 + b"ticket.id,text\r\n1,a\r\n")
    df = read_csv(spark, str(path))
    assert (df.columns, collect_sorted(df)) == (["ticket_id", "text"], [("1", "a")])


@pytest.fixture
def every_file_is_large(spark, monkeypatch):
    monkeypatch.setattr(folders, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(folders, "LINES_PER_PIECE", 50)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            yield


def write_records(path, header: tuple, records: list[tuple]) -> str:
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([header, *records])
    return str(path)


def test_large_file_is_read_in_parallel_preserving_rows_and_order(
    spark, tmp_path, every_file_is_large
):
    path = write_records(
        tmp_path / "large.csv", ("text", "summary"), make_edge_case_cells()
    )
    assert len(set(collect_sorted(read_csv(spark, path), spark_partition_id()))) >= 4
    df = inputs.read_input(spark, path, "predictions")
    assert collect_sorted(df, "row_no", "text", "summary") == [
        (n, *cells) for n, cells in enumerate(make_edge_case_cells(), start=1)
    ]


@pytest.mark.parametrize(
    "ending, compress",
    [("gz", gzip.compress), ("bz2", partial(bz2.compress, compresslevel=1))],
)
def test_compressed_file_is_parsed_in_parallel_preserving_order(
    spark, tmp_path, every_file_is_large, ending, compress
):
    # Use enough records to span several bzip2 blocks, which separate tasks decompress.
    records = make_edge_case_cells() * 6
    uncompressed_path = Path(
        write_records(tmp_path / "plain.csv", ("text", "summary"), records)
    )
    path = tmp_path / f"export.csv.{ending}"
    path.write_bytes(compress(uncompressed_path.read_bytes().removesuffix(b"\r\n")))
    assert (
        len(set(collect_sorted(read_csv(spark, str(path)), spark_partition_id()))) >= 4
    )
    df = inputs.read_input(spark, str(path), "predictions")
    assert collect_sorted(df, "row_no", "text", "summary") == [
        (n, *cells) for n, cells in enumerate(records, start=1)
    ]


def test_reads_directory_with_mixed_compression_codecs(spark, tmp_path):
    codecs = ["bzip2", "deflate", "gzip", "lz4", "none", "snappy"]
    for codec in codecs:
        df = make_df(spark, "text string", [(f"packed by\n{codec}",)]).coalesce(1)
        df.write.csv(str(tmp_path), mode="append", header=True, compression=codec)
    with pa.output_stream(tmp_path / "late.csv.zst", compression="zstd") as file:
        file.write(b'text\n"packed by\nzstd"')
    (tmp_path / "empty.csv.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "header.csv.gz").write_bytes(gzip.compress(b"text"))
    assert collect_sorted(read_csv(spark, str(tmp_path))) == [
        (f"packed by\n{codec}",) for codec in [*codecs, "zstd"]
    ]


def test_partitioned_round_trip_restores_partition_columns(spark, output):
    labels = ["007", "a/b=c", "100% + 2", "%41", "é [x]", None]
    df = make_df(
        spark,
        "text string, ticket_id bigint, label string",
        [("a\nb", *row) for row in enumerate(labels)],
    )
    write_csv(
        df.withColumnRenamed("ticket_id", "token_count"),
        output,
        partition_by=["token_count", "label"],
    )
    assert collect_sorted(
        inputs.read_input(spark, output, "predictions"), "text", "token_count", "label"
    ) == collect_sorted(df)


def test_header_column_takes_precedence_over_partition_column(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "export.csv.gz").write_bytes(
        gzip.compress(b"Day,text\nMonday,a\n")
    )
    assert collect_sorted(read_csv(spark, str(tmp_path))) == [("Monday", "a")]


def test_offset_is_consistent_across_file_splits(
    spark, tmp_path, output, every_file_is_large
):
    header = (
        "summary",
        "text",
        "ticket.id",
        "gt_category_1",
        "gt_department",
        "gt_category_2",
    )
    records = [
        (summary, text if n % 7 else "n/a", n, "", "", "")
        for n, (text, summary) in enumerate(make_edge_case_cells())
    ]
    path = write_records(tmp_path / "results.csv", header, records)
    result_df = summarize.summarize_file(
        spark, path, output, KeywordModel(), offset=1077
    ).rows
    records_with_text = enumerate(
        (record for record in records if record[1] != "n/a"), start=1
    )
    expected = [
        (position, n, text, position <= 1077)
        for position, (_, text, n, *_) in records_with_text
    ]
    assert (
        collect_sorted(result_df, "position", "ticket_id", "text", isnull("summary"))
        == expected
    )


@pytest.mark.parametrize(
    "body, fault",
    [
        ("a,b\n1,2\n3\n", "wrong_cell_count in record 2"),
        ('a,b\n1,"cut off', "unclosed_quote"),
        ("b,a\n", "header does not conform"),
    ],
)
def test_malformed_file_raises_on_read(spark, tmp_path, body, fault):
    (tmp_path / "broken.csv").write_text(body)
    with pytest.raises(Exception, match=fault):
        read_csv(spark, str(tmp_path), ["a", "b"]).count()


def test_splits_with_long_lines_are_size_bounded_and_not_shuffled(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(folders, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(folders, "BYTES_PER_PIECE", 20_000)
    records = [(str(n), "a" * 3000 + "\n" + "b" * 3000) for n in range(100)]
    path = write_records(tmp_path / "wide.csv", ("text", "summary"), records)
    splits_df = folders.read_csv_splits(spark, path)
    assert max(collect_sorted(splits_df, length("body"))) < (30_000,)
    splits_df.explain("formatted")
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    )
    assert "chunk#" in exchange_inputs and not re.search("text#|body#", exchange_inputs)
    assert collect_sorted(read_csv(spark, path)) == sorted(records)


def test_splits_are_not_sorted_when_record_tails_exceed_broadcast_limit(
    spark, tmp_path, capsys
):
    # Use random hex digits so Parquet compression cannot make the data look small enough to broadcast.
    rng = random.Random(0)
    count = joins.BROADCAST_LIMIT_BYTES // folders.BYTES_PER_PIECE + 2
    records = [
        (str(n), "a\n" + rng.randbytes(folders.BYTES_PER_PIECE // 2).hex())
        for n in range(count)
    ]
    path = write_records(tmp_path / "wide.csv", ("text", "summary"), records)
    df = read_csv(spark, path)
    df.explain("formatted")
    sort_inputs = " ".join(re.findall(r"\) Sort\nInput.*", capsys.readouterr().out))
    assert not re.search("text#|body#", sort_inputs)
    assert collect_sorted(df) == sorted(records)


def test_record_order_is_preserved_when_split_lookups_use_shuffled_hash_join(
    spark, tmp_path, monkeypatch, every_file_is_large
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 2_000)
    path = write_records(
        tmp_path / "large.csv", ("text", "summary"), make_edge_case_cells()
    )
    splits_df = folders.read_csv_splits(spark, path)
    records_df = inputs.read_input(spark, path, "predictions")
    assert [
        get_physical_plan(df).count("ShuffledHashJoin")
        for df in (splits_df, records_df)
    ] == [2, 1]
    assert collect_sorted(records_df, "row_no", "text", "summary") == [
        (n, *cells) for n, cells in enumerate(make_edge_case_cells(), start=1)
    ]


@pytest.mark.parametrize("count", [1_000, 4_000])
def test_hash_join_partition_size_stays_bounded_as_lookup_grows(
    spark, monkeypatch, count
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 20_000)
    lookup_df = spark.range(count).withColumn("ending", lpad("id", 100, "x"))
    joined_df = joins.join_streamed(spark.range(count + 1), lookup_df, ["id"], "left")
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        F.sum(length("ending")).alias("bytes")
    )
    assert max(collect_sorted(partition_sizes_df, "bytes")) < (25_000,)
    assert dict(collect_sorted(joined_df)) == {
        n: str(n).rjust(100, "x") if n < count else None for n in range(count + 1)
    }
