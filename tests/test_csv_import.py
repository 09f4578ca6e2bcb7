"""Import of a CSV delivery: quoted text, missing cells and lines that can't be read."""

import datetime as dt
import os

import pytest

from pointscore.sources.csv_import import import_csv_extract

# made-up delivery with deliberately damaged lines
HEADER = "isolate_id,date,patient,age,gender,ward,mo,PEN,OXA\n"
GOOD = ['1,2010-01-31,P1,70,F,ICU,B_X,R, R\n', '2,NA,"a ""b"", c",NA,,"",NA,na,"NA"\n', '3,2010-02-01, P3 ,999,M,ICU,B_X,"r","S"\n']
BAD = [("4,2010-01-31,P1", "wrong number of fields"), ("5,2010-01-31,P1,70,F,ICU,B_X,R,S,S", "wrong number of fields"), ("x6,2010-01-31,P1,70,F,ICU,B_X,R,S", "isolate_id can't be read"),
       ("7,31.01.2010,P1,70,F,ICU,B_X,R,S", "date can't be read"), ("8,2010-01-31,P1,unknown,F,ICU,B_X,R,S", "age can't be read")]
ROWS = [(1, dt.date(2010, 1, 31), "P1", 70, "F", "ICU", "B_X", "R", " R"), (2, None, 'a "b", c', None, None, None, None, "na", None),
        (3, dt.date(2010, 2, 1), " P3 ", 999, "M", "ICU", "B_X", "r", "S")]


def run(spark, scratch, text, **options):
    path = os.path.join(scratch, "delivery.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    rows = import_csv_extract(spark, path, f"{scratch}/isolates", f"{scratch}/rejected", **options)
    return rows, [tuple(r) for r in spark.read.parquet(f"{scratch}/rejected").collect()]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_unreadable_lines_are_set_aside(spark, scratch, line_breaks):
    rows, rejected = run(spark, scratch, HEADER + "".join(GOOD) + "".join(line + "\n" for line, _ in BAD), line_breaks=line_breaks)
    assert sorted(map(tuple, rows.collect())) == ROWS and dict(rows.dtypes)["isolate_id"] == "bigint" and dict(rows.dtypes)["age"] == "int"
    assert sorted(rejected) == sorted(BAD)


def test_quoted_line_breaks_stay(spark, scratch):
    rows, rejected = run(spark, scratch, HEADER + '1,2010-01-31,"P\n1\r\n",70,F,ICU,B_X,R,S\n' + '2,2010-01-31,"Q\n2",old,F,ICU,B_X,R,S\n' + GOOD[2])
    assert sorted(r["patient"] for r in rows.collect()) == [" P3 ", "P\n1\r\n"]
    assert rejected == [('2,2010-01-31,"Q\n2",old,F,ICU,B_X,R,S', "age can't be read")]


def test_a_delivery_without_rows(spark, scratch):
    rows, rejected = run(spark, scratch, HEADER)
    assert rows.count() == 0 and rejected == []
