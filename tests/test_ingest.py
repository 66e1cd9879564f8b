"""Tests for ingesting and exporting file deliveries. All file contents are synthetic."""

import json
from pathlib import Path

import pytest

from adfunnel.plans import ingest
from adfunnel.sources.landing import read_delivered_files
from tests.support import SimulatedCrash, collect_sorted_rows, write_tables


def make_landing_lines(delivery_id: int, file_name: str, *lines: str) -> list[tuple]:
    return [
        (delivery_id, file_name, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_directory_ingest_flags_malformed_lines(spark, tmp_path, output):
    lines = [
        "a,b,c,d,e,f",
        '1,NULL,"3",,5, 2.5e1 ',
        '2,null,3,4,5,"1,299"',
        "   ",
        "3, 2,3",
    ]
    lines.append("4,2,3,4,5,6,7")
    (tmp_path / "in" / "1").mkdir(parents=True)
    (tmp_path / "in" / "1" / "ad_feature.csv").write_text("\r\n".join(lines))
    (tmp_path / "in" / "1" / "raw_sample.csv").write_text("a\n9\n")
    assert collect_sorted_rows(
        ingest.ingest_ad_csv(spark, str(tmp_path / "in"), output.folder)
    ) == [
        (1, None, 3, None, 5, 25.0, False),
        (2, None, 3, 4, 5, None, True),
        (3, None, 3, None, None, None, True),
        (4, 2, 3, 4, 5, 6.0, True),
    ]
    assert output.last_report("ad_feature") == {"n_lines": 4, "n_damaged": 3}


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)]
    for path in ("delivery_id=12/a.csv", "drop 0/b.csv"):
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        actual = collect_sorted_rows(read_delivered_files(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == make_landing_lines(0, "b.csv", *lines) + make_landing_lines(
        12, "a.csv", *lines
    )


def test_document_export_is_idempotent(spark, tmp_path, output, stop_before_commit):
    first_delivery = make_landing_lines(
        1, "ads.csv", "id,note", '1,"say ""hi"", twice"', "2", "2"
    )
    first_delivery += make_landing_lines(1, "bad.csv", "id,id", "1,2")
    second_delivery = make_landing_lines(2, "users.csv", "id", "NULL")

    def run_export(folder: str, lines: list[tuple]) -> list[tuple]:
        data_dir = write_tables(tmp_path / folder, landing_lines=lines)
        documents = ingest.export_documents(spark, data_dir, output.folder)
        return [
            (collection, json.loads(doc))
            for collection, _, _, doc in collect_sorted_rows(documents)
        ]

    stop_before_commit("collections", 1)
    with pytest.raises(SimulatedCrash):
        run_export("monday", first_delivery)
    expected = [
        ("ads", {"id": "1", "note": 'say "hi", twice'}),
        ("ads", {"id": "2", "note": None}),
        ("ads", {"id": "2", "note": None}),
        ("users", {"id": "NULL"}),
    ]
    assert (
        run_export("tuesday", first_delivery + second_delivery)
        == run_export("wednesday", second_delivery)
        == expected
    )
    assert collect_sorted_rows(
        output.table("exported_files").read().select("file_name", "status")
    ) == [
        ("ads.csv", "exported"),
        ("bad.csv", "repeated_name"),
        ("users.csv", "exported"),
    ]
    assert (Path(output.table("collections").folders()[0]) / "collection=ads").is_dir()


def test_failed_export_is_not_recorded_and_can_be_retried(
    spark, tmp_path, output, stop_before_commit
):
    daily_dirs = [
        write_tables(
            tmp_path / day,
            landing_lines=make_landing_lines(delivery_id, "ads.csv", "day", day),
        )
        for delivery_id, day in enumerate(["monday", "tuesday"])
    ]
    stop_before_commit("collections", 1)
    with pytest.raises(SimulatedCrash):
        ingest.export_documents(spark, daily_dirs[0], output.folder)
    assert ingest.export_documents(spark, daily_dirs[1], output.folder).count() == 1
    assert collect_sorted_rows(
        output.table("exported_files").read().select("delivery_id")
    ) == [(1,)]
    documents = ingest.export_documents(spark, daily_dirs[0], output.folder)
    assert collect_sorted_rows(documents.select("field_values")) == [
        (["monday"],),
        (["tuesday"],),
    ]


def test_each_folder_gets_unique_delivery_id(spark, tmp_path):
    def write_delivery(folder: str) -> None:
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "ads.csv").write_text(f"{folder}\n1\n")

    folders = ["2017-05-12", "2017-05-13", "2017/06/12", "early", "late"]
    for folder in folders:
        write_delivery(folder)
    documents = ingest.export_documents(spark, str(tmp_path))
    assert collect_sorted_rows(documents.select("field_names")) == [
        ([folder],) for folder in folders
    ]
    delivery_ids = [
        row[0]
        for row in collect_sorted_rows(ingest.landing_file_audit(spark, str(tmp_path)))
    ]
    assert delivery_ids[0] < delivery_ids[1] < 0 and delivery_ids[2:] == [
        20170512,
        20170513,
        20170612,
    ]
    assert (
        read_delivered_files(spark, f"{tmp_path}/2017-05-13").first().delivery_id
        == 20170513
    )

    write_delivery("2017_05_12")
    with pytest.raises(ValueError, match="both in delivery 20170512"):
        read_delivered_files(spark, str(tmp_path))


def test_incremental_ingest_appends_only_new_files(spark, tmp_path, output):
    def ingest_deliveries(*delivery_ids: int) -> list[tuple]:
        lines = [
            line
            for n in delivery_ids
            for line in make_landing_lines(n, "ad_feature.csv", "h", str(n))
        ]
        data_dir = write_tables(tmp_path / str(sum(delivery_ids)), landing_lines=lines)
        return collect_sorted_rows(
            ingest.ingest_ad_csv(spark, data_dir, output.folder).select("adgroup_id")
        )

    assert [ingest_deliveries(1), ingest_deliveries(2), ingest_deliveries(2, 3)] == [
        [(1,)],
        [(1,), (2,)],
        [(1,), (2,), (3,)],
    ]


def test_late_arriving_delivery_does_not_overwrite_newer_records(
    spark, tmp_path, output
):
    def merge_delivery(delivery_id: int, *lines: str) -> list[tuple]:
        landing_lines = make_landing_lines(delivery_id, "ad_feature.csv", "h", *lines)
        data_dir = write_tables(
            tmp_path / str(delivery_id), ad_feature=[], landing_lines=landing_lines
        )
        merged = ingest.ad_catalog_merge(spark, data_dir, output.folder)
        return collect_sorted_rows(
            merged.select("adgroup_id", "price", "delivery_id", "outcome")
        )

    merge_delivery(2, "1,,,,,20", "2,,,,,20")
    assert merge_delivery(1, "3,,,,,10", "1,,,,,10") == [
        (1, 20.0, 2, "unchanged"),
        (2, 20.0, 2, "unchanged"),
        (3, 10.0, 1, "inserted"),
    ]


def test_catalog_merge_is_atomic_and_idempotent(
    spark, tmp_path, output, stop_before_commit
):
    data_dir = write_tables(
        tmp_path,
        ad_feature=[
            (1, 1, 1, 1, None, 0.1),
            (2, 2, 2, 2, 2, 2.0),
            (3, 3, 3, 3, 3, 3.0),
        ],
        landing_lines=[
            *make_landing_lines(
                2, "ad_feature.csv", "h", "2,9", "1,1,1,1,NULL,0.1", "x,1", "4,,,,,4"
            ),
            *make_landing_lines(1, "ad_feature.csv", "h", "", "", "2,8"),
        ],
    )
    merged = ingest.ad_catalog_merge(spark, data_dir, output.folder)
    changes = merged.select(
        "adgroup_id", "cate_id", "campaign_id", "delivery_id", "outcome"
    )
    assert collect_sorted_rows(changes) == [
        (1, 1, 1, 2, "unchanged"),
        (2, 9, None, 2, "updated"),
        (3, 3, 3, None, "unchanged"),
        (4, None, None, 2, "inserted"),
    ]
    stop_before_commit("ad_feature", 2)
    with pytest.raises(SimulatedCrash):
        ingest.ad_catalog_merge(spark, data_dir, output.folder)
    assert collect_sorted_rows(
        output.table("ad_feature").read().select(merged.columns)
    ) == collect_sorted_rows(merged)
    rerun_result = ingest.ad_catalog_merge(spark, data_dir, output.folder)
    assert collect_sorted_rows(rerun_result.drop("outcome")) == collect_sorted_rows(
        merged.drop("outcome")
    )
    assert collect_sorted_rows(output.table("ad_quarantine").read()) == [
        (2, "ad_feature.csv", 4, "x,1")
    ]


def test_column_family_tables_have_unique_row_key_and_one_nested_column(
    spark, awkward_data, output
):
    ingest.column_family_tables(spark, awkward_data, output.folder)
    for name, (_, family) in ingest.COLUMN_FAMILIES.items():
        table = output.table(f"families/{name}").read()
        assert table.columns == ["row_key", family]
        assert table.count() == table.select("row_key").distinct().count()
