"""Ranges of keys that can be read side by side, from tables and from a stand-in for a database."""

import random
import re
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.pieces import key_pieces
from tidemark.sources.catalog import JdbcCatalog, key_predicates, sql_literal
from tidemark.sources.scans import range_pieces


def at(n):
    return format(n, "020x")


def check(pieces, keys, most):
    """The ranges follow each other, hold every row, and are neither too large nor needlessly small."""
    counts, held = Counter(keys), []
    assert [p["piece"] for p in pieces] == list(range(1, len(pieces) + 1))
    for p in pieces:
        own = sorted(k for k in counts if tuple(p["from_key"]) <= k <= tuple(p["to_key"]))
        assert own[0] == tuple(p["from_key"]) and own[-1] == tuple(p["to_key"])
        assert p["rows"] == sum(counts[k] for k in own) and (p["rows"] <= most or len(own) == 1)
        held += own
    assert held == sorted(counts)
    assert all(a["rows"] + b["rows"] > most for a, b in zip(pieces, pieces[1:]))


@pytest.mark.parametrize("most", [1, 7, 50, 10_000])
def test_pieces_of_a_skewed_table(spark, most):
    pick = random.Random(6)
    # one key has a third of all rows
    keys = [pick.choice([("m", "7"), (pick.choice("abmÄz"), str(pick.randint(1, 9))), (f"k{pick.randint(0, 200):03d}", "1")]) for _ in range(900)]
    rows = spark.createDataFrame([(a, int(b), "x") for a, b in keys], "area string, seat int, rows string").repartition(4)
    check(key_pieces(rows, ["area", "seat"], most).orderBy("piece").collect(), keys, most)


def test_pieces_of_odd_tables(spark):
    assert key_pieces(spark.createDataFrame([], "id int"), ["id"]).count() == 0
    rows = spark.createDataFrame([(None,), (None,), (bytearray(b"\xff"),), (bytearray(b"\x01"),)], "position binary")
    found = key_pieces(rows, ["position"], 2).orderBy("piece").collect()
    assert [(r["from_key"], r["to_key"], r["rows"]) for r in found] == [([None], [None], 2), (["01"], ["ff"], 2)]


class Database(JdbcCatalog):
    """Answers the catalog's SQL from rows given by the test, and counts what each task would read."""

    def __init__(self, spark, table, rows, **options):
        super().__init__(spark, {}, **options)
        self.table, self.rows, self.sizes = table, rows, []

    def query(self, text):
        asked = re.search(r"fn_cdc_get_all_changes_dbo_t\(.*?'0x(\w+)'.*?'0x(\w+)'", text)
        if asked:
            found = self.rows.where(F.lower(F.hex("__$start_lsn")).between(*asked.groups()))
            self.sizes.append(found.count())
            return found
        self.rows.createOrReplaceTempView("stand_in")
        text = re.sub(r"\b0x(\w+)", r"X'\1'", text.replace(self.table, "stand_in"))
        return self.spark.sql(re.sub(r"\bN'", "'", text.replace('"', "`")))

    def read_pieces(self, table, predicates):
        parts = [self.query(f"SELECT * FROM {table} WHERE {p}") for p in predicates]
        self.sizes = [p.count() for p in parts]
        return reduce(DataFrame.unionAll, parts)


def test_table_with_a_text_key_is_read_in_even_pieces(spark):
    rows = spark.range(1000).selectExpr("concat('tisch''', id % 97, 'ä') area", "cast(id as int) seat", "id v")
    rows = rows.unionAll(spark.createDataFrame([(None, 1, 1), ("tisch", None, 2)], "area string, seat int, v long"))
    database = Database(spark, '"dbo"."t"', rows, piece_rows=100, keys={"dbo.t": ["area", "seat"]})
    assert database.snapshot("dbo.t").count() == 1002
    assert len(database.sizes) == 11 and max(database.sizes) <= 102


def test_changes_are_read_in_pieces_of_similar_size(spark):
    # nine tenths of the changes lie in a hundredth of the range
    place = "unhex(lpad(hex(if(id < 900, id, (id - 890) * 9000)), 20, '0'))"
    rows = spark.range(1000).selectExpr("id", f"{place} as `__$start_lsn`")
    database = Database(spark, '"cdc"."dbo_t_CT"', rows, piece_rows=100)
    assert database.change_range("dbo.t", at(0), at(10**6)).count() == 1000
    assert len(database.sizes) >= 10 and max(database.sizes) <= 101


def test_range_pieces_cover_the_range_once():
    parts = range_pieces(at(5), at(16), [at(9), at(7), at(9), at(16), at(99), at(2)])
    assert parts == [(at(5), at(7)), (at(8), at(9)), (at(10), at(16))]
    assert range_pieces(at(7), at(7), []) == [(at(7), at(7))]


def test_conditions_quote_their_values():
    assert key_predicates(["a"], []) == ["1 = 1"]
    assert sql_literal("x' OR 1=1 --") == "'x'' OR 1=1 --'" and sql_literal("ä") == "N'ä'" and sql_literal(b"\x01") == "0x01"
    with pytest.raises(TypeError):
        sql_literal(1.5)
