"""Delimited imports on small built files; names and values are made up for the tests."""

from pyspark.sql import functions as F

from tessera.operators import staff

LINES = "file_name string, line_number long, line string"


def test_generic_import_by_position(spark):
    rows = [("a.tsv", 1, "x\tk1\ty\r"), ("a.tsv", 2, "x2\tk1\t"), ("a.tsv", 3, "\t\t"), ("a.tsv", 4, "too\tfew"),
            ("b.tsv", 1, "z\tk2\tw"), ("b.tsv", 2, "")]
    df = spark.createDataFrame(rows, LINES)
    cells = staff.import_delimited(df, ["d:one", "rowkey", "d:two"], F.lit(7), separator="\t", row_key_index=1)
    got = sorted(tuple(r) for r in cells.collect())
    assert got == [("k1", "d", "one", 7, "x2"), ("k1", "d", "two", 7, ""),
                   ("k2", "d", "one", 7, "z"), ("k2", "d", "two", 7, "w")]


def test_staff_audit_and_typed_rows(spark):
    rows = [("f1.csv", 1, "empno,ename,designation,manager,hire_date,sal,deptno"),
            ("f1.csv", 2, "7369,SMITH,CLERK,7902,12/17/1980,800,20\r"),
            ("f1.csv", 3, "7839,KING,PRESIDENT,NULL,11/17/1981,5000.50,10"),
            ("f1.csv", 4, ",NOKEY,CLERK,1,1/1/2000,1,1"),
            ("f1.csv", 5, "7499, ALLEN ,SALESMAN,7698,2/20/1981,1600,x"),
            ("f2.csv", 1, "7369,SMITH,ANALYST,7566,1/2/1990,900.5,30")]
    df = spark.createDataFrame(rows, LINES)
    audit = {r["file_name"]: tuple(r)[1:] for r in staff.import_audit(df).collect()}
    assert audit["f1.csv"][:3] == (5, 4, 1)
    assert audit[None][:3] == (6, 5, 1)
    assert audit[None][3] == sum(len(line.encode()) + 1 for _, _, line in rows)
    table, rejects = staff.typed_staff(df)
    typed = {r["empno"]: r for r in table.collect()}
    assert sorted(typed) == [7369, 7839]
    assert typed[7369]["designation"] == "ANALYST" and str(typed[7369]["sal"]) == "900.50"
    assert typed[7839]["manager"] is None and str(typed[7839]["hire_date"]) == "1981-11-17"
    assert [r["line_number"] for r in rejects.collect()] == [5]


def test_numbers_followed_by_a_carriage_return_are_rejected(spark):
    rows = [("f.csv", 2, "7369,SMITH,CLERK,7902,12/17/1980,800,20\r\r"), ("f.csv", 3, "7370,SMITH,CLERK,7902,12/17/1980,800\r,20"),
            ("f.csv", 4, "7371,SMITH,CLERK,7902,12/17/1980,800,20\r")]
    table, rejects = staff.typed_staff(spark.createDataFrame(rows, LINES))
    assert [r["empno"] for r in table.collect()] == [7371] and rejects.count() == 2
