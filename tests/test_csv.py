"""Headerless CSV exports read back exactly: quotes, commas, outer spaces, accents, nulls."""

from __future__ import annotations

from pathlib import Path

import pytest

from spokes import schemas
from spokes import jobs
from spokes.sources.exports import RawExports, read_raw_csv, split_raw_csv


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rider_export_round_trips_through_csv(spark, odd, scratch):
    riders = RawExports(spark, odd).riders()
    folder = f"{scratch}/riders_csv"
    (
        riders.write.option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    back = read_raw_csv(spark, folder, schemas.RIDER_COLUMNS)
    assert back.schema == schemas.RAW_RIDERS
    assert _rows(back) == _rows(riders)


def test_short_rows_are_padded_with_nulls(spark, scratch):
    folder = Path(scratch) / "short"
    folder.mkdir()
    (folder / "part.csv").write_text('s1,"Dock, North",41.9\ns2,  Spaced  ,41.8,-87.6\n')
    got = {r["station_id"]: tuple(r) for r in read_raw_csv(spark, str(folder), schemas.STATION_COLUMNS).collect()}
    assert got["s1"] == ("s1", "Dock, North", "41.9", None)
    assert got["s2"] == ("s2", "  Spaced  ", "41.8", "-87.6")


@pytest.mark.parametrize("line", ["s1,Dock, North,41.9,-87.6", "s1,Dock,41.9,-87.6,"])
def test_surplus_fields_raise_or_are_set_aside(spark, scratch, line):
    folder = Path(scratch) / f"long-{len(line)}"
    folder.mkdir()
    (folder / "part.csv").write_text(f's2,"Dock, South",41.8,-87.5\n{line}\ns3,Short,41.7\n')
    with pytest.raises(Exception, match="surplus fields"):
        read_raw_csv(spark, str(folder), schemas.STATION_COLUMNS).collect()
    rows, lines = split_raw_csv(spark, str(folder), schemas.STATION_COLUMNS)
    assert _rows(rows) == [("s2", "Dock, South", "41.8", "-87.5")]
    assert rows.select("station_id").count() == 1
    assert _rows(lines) == sorted([(line,), ("s3,Short,41.7",)], key=repr)


def test_a_very_long_quoted_field_is_read(spark, scratch):
    folder = Path(scratch) / "wide"
    folder.mkdir()
    name = 'Dock ""North"", ' * 20_000
    (folder / "part.csv").write_text(f's1,"{name}",41.9\n')
    assert _rows(read_raw_csv(spark, str(folder), schemas.STATION_COLUMNS)) == [("s1", name.replace('""', '"'), "41.9", None)]


def test_a_line_break_in_a_trip_or_payment_is_part_of_its_field(spark, scratch):
    # made-up records
    (Path(scratch) / "trips_raw.csv").write_text('t1,"docked\nbike",2021-06-01 08:00:00,,A,B,1\nt2,x,,,,,2\n')
    (Path(scratch) / "payments_raw.csv").write_text('p1,2021-06-01,"9\n.00",1\n')
    exports = RawExports(spark, scratch, "csv")
    assert _rows(exports.trips()) == [("t1", "docked\nbike", "2021-06-01 08:00:00", None, "A", "B", "1"), ("t2", "x", None, None, None, None, "2")]
    assert _rows(exports.payments()) == [("p1", "2021-06-01", "9\n.00", "1")]
    assert exports.rejected("trips").isEmpty() and exports.rejected("payments").isEmpty()


def test_warehouse_from_csv_equals_the_one_from_parquet(spark, odd, scratch):
    exports = RawExports(spark, odd)
    for kind, (export, _) in schemas.RAW_EXPORTS.items():
        exports.raw(kind).write.csv(
            f"{scratch}/csv/{export}.csv", quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    with open(f"{scratch}/csv/stations_raw.csv/part-more.csv", "w") as more:
        more.write("made,up,line\n")
    got = {r["table_name"]: (r["row_count"], r["rejected_count"]) for r in
           jobs.build_warehouse_from_csv(spark, f"{scratch}/csv", f"{scratch}/from-csv").collect()}
    expected = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, odd, f"{scratch}/from-parquet").collect()}
    assert got == {table: (n, int(table == "dim_stations")) for table, n in expected.items()}
