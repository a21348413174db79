"""Sources: zip archives read on executors, JDBC options, table replacement (made-up inputs)."""

import datetime as dt
import gzip
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from feedmart.sources.archives import UnsafeMemberError, member_path, read_archive_lines, unpack_files
from feedmart.sources.jdbc import jdbc_options, partition_options
from feedmart.sources.staging import exclusive, LockedError, read_current, replace_table


def _zip(folder, name, members):
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w") as zf:
        for member, text in members.items():
            zf.writestr(member, text)
    return path


def test_archive_members_become_lines(spark):
    folder = tempfile.mkdtemp(prefix="feedmart-zip-")
    # Made-up vendor files inside two archives, one with an upper-case extension.
    _zip(folder, "abcd_42.zip", {"abcd_prod_42.csv": "UPC,Name\n1,a\n2,b\n",
                                 "abcd_fact_42.csv": "UPC,Units\n1,3\n"})
    _zip(folder, "efgh_7.ZIP", {"efgh_prod_7.txt": "UPC|Name\n9|z"})
    rows = read_archive_lines(spark, folder).collect()
    got = sorted((r.archive_name, r.file_path, r.line_no, r.line) for r in rows)
    assert got == [
        ("abcd_42.zip", "WORK/abcd_42/abcd_fact_42.csv", 1, "UPC,Units"),
        ("abcd_42.zip", "WORK/abcd_42/abcd_fact_42.csv", 2, "1,3"),
        ("abcd_42.zip", "WORK/abcd_42/abcd_prod_42.csv", 1, "UPC,Name"),
        ("abcd_42.zip", "WORK/abcd_42/abcd_prod_42.csv", 2, "1,a"),
        ("abcd_42.zip", "WORK/abcd_42/abcd_prod_42.csv", 3, "2,b"),
        ("efgh_7.ZIP", "WORK/efgh_7/efgh_prod_7.txt", 1, "UPC|Name"),
        ("efgh_7.ZIP", "WORK/efgh_7/efgh_prod_7.txt", 2, "9|z"),
    ]


def test_archive_errors(spark):
    with pytest.raises(UnsafeMemberError):
        member_path("WORK", "x.zip", "../../etc/passwd")
    assert member_path("WORK", "x.zip", "a/./b.csv") == "WORK/x/a/./b.csv"
    empty = tempfile.mkdtemp(prefix="feedmart-zip-")
    with pytest.raises(Exception):
        read_archive_lines(spark, empty)
    corrupt = tempfile.mkdtemp(prefix="feedmart-zip-")
    with open(os.path.join(corrupt, "bad.zip"), "wb") as fh:
        fh.write(b"this is not a zip archive")
    with pytest.raises(Exception, match="zip"):
        read_archive_lines(spark, corrupt).collect()


def test_jdbc_options():
    # Made-up connection settings; no database is contacted.
    opts = jdbc_options("jdbc:postgresql://db.example/ref", "reader", "secret",
                        "org.postgresql.Driver", {"sslmode": "require"})
    assert opts == {"url": "jdbc:postgresql://db.example/ref", "user": "reader",
                    "password": "secret", "driver": "org.postgresql.Driver",
                    "sslmode": "require"}
    assert partition_options("cntrt_id", 1000, 2000, 8) == {
        "partitionColumn": "cntrt_id", "lowerBound": "1000", "upperBound": "2000",
        "numPartitions": "8"}
    with pytest.raises(ValueError):
        partition_options("c", 5, 1, 2)


def test_members_may_be_gzipped_or_archives(spark):
    inner, outer = io.BytesIO(), io.BytesIO()
    with zipfile.ZipFile(inner, "w") as archive:
        archive.writestr("deep.csv.gz", gzip.compress(b"d\n"))
    with zipfile.ZipFile(outer, "w") as archive:
        archive.writestr("./a.csv.gz", gzip.compress(b"h\r\n1\n"))
        archive.writestr("sub/in.ZIP", inner.getvalue())
    files = spark.createDataFrame([("run 1.zip", bytearray(outer.getvalue()), dt.datetime(2024, 1, 1))],
                                  "file_name string, content binary, landed_ts timestamp")
    rows = unpack_files(files).select("file_path", "archive_name", "line_no", "line").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        ("WORK/run 1.zip", None, None, None), ("WORK/run 1/./a.csv.gz", "run 1.zip", 1, "h"),
        ("WORK/run 1/./a.csv.gz", "run 1.zip", 2, "1"), ("WORK/run 1/sub/in.ZIP", "run 1.zip", None, None),
        ("WORK/run 1/sub/in/deep.csv.gz", "in.ZIP", 1, "d")], key=repr)


def test_replace_table_reads_itself(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="feedmart-tbl-"), "t")
    spark.createDataFrame([(1,), (2,)], "a bigint").write.parquet(path)
    current = spark.read.parquet(path)
    replace_table(current.where("a > 1").union(spark.createDataFrame([(3,)], "a bigint")), path)
    assert sorted(r.a for r in read_current(spark, path).collect()) == [2, 3]
    replace_table(read_current(spark, path).where("a = 3"), path)
    assert [r.a for r in read_current(spark, path).collect()] == [3]
    assert sorted(os.listdir(os.path.dirname(path))) == ["t"]


def test_an_interrupted_write_leaves_the_table_readable(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    replace_table(spark.createDataFrame([(1,)], "a bigint"), path)
    broken = spark.createDataFrame([(2,), (3,)], "a bigint").selectExpr("if(a = 3, raise_error('stopped'), a) as a")
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, path)
    assert [r.a for r in read_current(spark, path).collect()] == [1]


def test_one_job_at_a_time_holds_a_lock(spark):
    lock = os.path.join(tempfile.mkdtemp(), "new", "lock")
    with exclusive(spark, lock):
        with pytest.raises(LockedError):
            with exclusive(spark, lock, wait=0):
                pass
    with exclusive(spark, lock, wait=0):
        pass


def test_landing_folder_reads_files_with_line_numbers(spark):
    from feedmart.sources.landing import landing_lines, landing_listing
    root = os.path.join(tempfile.mkdtemp(prefix="feedmart-landing-"), "WORK")
    os.makedirs(root)
    # Made-up vendor files: a plain csv, a gzipped tab file and a file with many lines.
    with open(os.path.join(root, "abcd_prod_42.csv"), "w") as fh:
        fh.write(' UPC ,Name\n1,"a, ""b"""\n\n2,c\n')
    with gzip.open(os.path.join(root, "abcd_fact_42.txt.gz"), "wt") as fh:
        fh.write("UPC\tUnits\n1\t3\n")
    with open(os.path.join(root, "abcd_mkt_42.csv"), "w") as fh:
        fh.write("\n".join(f"M{i:05d},x" for i in range(3000)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = landing_lines(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_path, []).append((r.line_no, r.line))
    assert sorted(by_file["WORK/abcd_prod_42.csv"]) == [
        (1, " UPC ,Name"), (2, '1,"a, ""b"""'), (3, ""), (4, "2,c")]
    assert sorted(by_file["WORK/abcd_fact_42.txt.gz"]) == [(1, "UPC\tUnits"), (2, "1\t3")]
    assert sorted(by_file["WORK/abcd_mkt_42.csv"]) == [(i + 1, f"M{i:05d},x") for i in range(3000)]
    listing = {r.file_name: r for r in landing_listing(spark, root).collect()}
    assert set(listing) == {"abcd_prod_42.csv", "abcd_fact_42.txt.gz", "abcd_mkt_42.csv"}
    assert listing["abcd_prod_42.csv"].file_path == "WORK/abcd_prod_42.csv"
    assert listing["abcd_prod_42.csv"].archive_name is None


def test_export_single_file_and_staged_runs(spark):
    from feedmart.sources.staging import export_single_file, read_runs, write_runs
    root = tempfile.mkdtemp(prefix="feedmart-stage-")
    df = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 20, "c")],
                               "cntrt_id bigint, run_id bigint, v string").repartition(3)
    out = os.path.join(root, "export")
    export_single_file(df, out)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1
    staged = os.path.join(root, "staged")
    write_runs(df, staged)
    # Re-staging run 10 replaces only that run's folder.
    write_runs(spark.createDataFrame([(1, 10, "z")], "cntrt_id bigint, run_id bigint, v string"),
               staged)
    got = sorted((r.run_id, r.v) for r in read_runs(spark, staged).collect())
    assert got == [(10, "z"), (11, "b"), (20, "c")]
    assert [r.v for r in read_runs(spark, staged, 11).collect()] == ["b"]
    # Runs 10 and 11 are staged again, but only 11 has rows now.
    write_runs(df.where("run_id = 11"), staged, runs=df.where("cntrt_id = 1"))
    assert sorted(r.v for r in read_runs(spark, staged).collect()) == ["b", "c"]
    write_runs(df.limit(0), staged, runs=df.where("run_id = 20"))
    assert [r.v for r in read_runs(spark, staged).collect()] == ["b"]


def test_staged_runs_share_files(spark):
    from feedmart.sources.staging import read_runs, write_runs
    staged = os.path.join(tempfile.mkdtemp(prefix="feedmart-stage-"), "staged")
    df = spark.range(300).selectExpr("id % 3 as cntrt_id", "id + 5000 as run_id", "cast(id as string) as v")
    write_runs(df, staged)
    files = [f for _, _, names in os.walk(staged) for f in names if f.endswith(".parquet")]
    assert len(files) < 10
    # Two runs are staged again, one of them without rows; all others keep theirs.
    write_runs(df.where("run_id = 5007").withColumn("v", F.lit("new")), staged, df.where("run_id in (5007, 5008)"))
    rows = {r.run_id: r.v for r in read_runs(spark, staged).collect()}
    assert rows == {5000 + i: "new" if i == 7 else str(i) for i in range(300) if i != 8}


def test_file_names_meet_every_pattern_prefix(spark):
    from feedmart.sources.delivery import match_prefix
    files = spark.createDataFrame([("7_x.csv",), ("a12.csv",), ("ab3.csv",), ("b.csv",)], "file_name string")
    patterns = spark.createDataFrame([("",), ("a",), ("ab",), ("zz",)], "prefix string")
    found = match_prefix(files, patterns, digit_after=True)
    assert sorted(map(tuple, found.select("file_name", "prefix", "run_id").collect())) == [
        ("7_x.csv", "", 7), ("a12.csv", "a", 12), ("ab3.csv", "ab", 3)]


def test_unpacked_files_keep_odd_lines(spark):
    import datetime as dt
    import io
    import zipfile

    from feedmart.sources.archives import line_rows, listing_rows, unpack_files
    # Made-up deliveries with characters that look like line ends but are none.
    text = "h1\r\na\u2028b\x0c\x85c\n\nlast"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("sub dir/m 1.csv", text)
        archive.writestr("empty.csv", "")
    when = dt.datetime(2025, 1, 2)
    rows = [("run 1.ZIP", packed.getvalue(), when), ("p.csv.gz", gzip.compress(text.encode()), when), ("e.csv", b"", when)]
    unpacked = unpack_files(spark.createDataFrame(rows, "file_name string, content binary, landed_ts timestamp"))
    lines = ["h1", "a\u2028b\x0c\x85c", "", "last"]
    assert sorted(map(tuple, line_rows(unpacked).collect())) == sorted(
        (path, i + 1, line) for path in ("WORK/run 1/sub dir/m 1.csv", "WORK/p.csv.gz") for i, line in enumerate(lines))
    assert {(r.file_path, r.archive_name) for r in listing_rows(unpacked).collect()} == {
        ("WORK/run 1.ZIP", None), ("WORK/run 1/sub dir/m 1.csv", "run 1.ZIP"), ("WORK/run 1/empty.csv", "run 1.ZIP"),
        ("WORK/p.csv.gz", None), ("WORK/e.csv", None)}
