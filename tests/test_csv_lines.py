from sortiekit import columns as C
from sortiekit.sources.csv_lines import malformed_line_report, parse_csv_lines

# Two made-up deliveries with reordered headers, an extra column, quoting,
# short and long rows and blank lines.
FILES = {
    "a.csv": [
        "record_id,MSNDATE,WEAPONTYPE,NUMWEAPONSDELIVERED,WEAPONTYPEWEIGHT,TGTLATDD_DDD_WGS84,TGTLONDDD_DDD_WGS84",
        '1,19650101,"CLUSTER, ANTI-PERS 750 LB (C4)",2,750,16.5,106.1',
        "2,19650102,W1,,\"\",  ,106.1",
        "",
        "3,19650103,W1",
        "4,19650104,W1,1,500,16.5,106.1,EXTRA,MORE",
    ],
    "b.csv": [
        "TGTTYPE,record_id,REMARKS,PERIODOFDAY",
        "TRUCK PARK,10,\"a, b\",N",
        ",11,,D",
        "",
        "",
    ],
}


def _lines(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_each_file_is_mapped_by_its_own_header(spark):
    parsed = {(r["file_name"], r["line_no"]): r.asDict() for r in parse_csv_lines(_lines(spark)).collect()}
    assert sorted(parsed) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 5), ("a.csv", 6), ("b.csv", 2), ("b.csv", 3)]
    first = parsed[("a.csv", 2)]
    assert first["WEAPONTYPE"] == "CLUSTER, ANTI-PERS 750 LB (C4)" and first["NUMWEAPONSDELIVERED"] == "2"
    assert first["TGTTYPE"] is None and first["PERIODOFDAY"] is None
    second = parsed[("a.csv", 3)]
    assert second["NUMWEAPONSDELIVERED"] is None and second["WEAPONTYPEWEIGHT"] is None
    assert second["TGTLATDD_DDD_WGS84"] == "  "
    short = parsed[("a.csv", 5)]
    assert short["WEAPONTYPE"] == "W1" and short["NUMWEAPONSDELIVERED"] is None and short["TGTLONDDD_DDD_WGS84"] is None
    long = parsed[("a.csv", 6)]
    assert long["TGTLONDDD_DDD_WGS84"] == "106.1"
    other = parsed[("b.csv", 2)]
    assert other["record_id"] == "10" and other["TGTTYPE"] == "TRUCK PARK" and other["PERIODOFDAY"] == "N"
    assert parsed[("b.csv", 3)]["TGTTYPE"] is None
    out = parse_csv_lines(_lines(spark))
    assert out.columns == ["file_name", "line_no", *C.CSV_RECORD_COLUMNS]
    assert all(t == "string" for c, t in out.dtypes if c in C.CSV_RECORD_COLUMNS)


def test_malformed_line_report(spark):
    got = {r["file_name"]: r.asDict() for r in malformed_line_report(_lines(spark)).collect()}
    assert got["a.csv"] == {"file_name": "a.csv", "n_lines": 6, "n_blank": 1, "n_records": 4, "n_short": 1,
                            "n_long": 1, "n_header_fields": 7}
    assert got["b.csv"] == {"file_name": "b.csv", "n_lines": 5, "n_blank": 2, "n_records": 2, "n_short": 0,
                            "n_long": 0, "n_header_fields": 4}
    for r in got.values():
        assert r["n_lines"] == 1 + r["n_blank"] + r["n_records"]
