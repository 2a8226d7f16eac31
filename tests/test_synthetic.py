"""Seeded generators: their laws, and the same rows however the work is split."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import synthetic
from strata.plans import synthetic as gen
from strata.session import read_table
from tests.conftest import data_root
from tests.helpers import bag


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_purchase_lines_laws(spark, small):
    lines = gen.generate_purchase_lines(spark, small, n=200, seed=3)
    rows = lines.collect()
    people = {r[0] for r in read_table(spark, small, "people").select("id_pessoa").collect()}
    prices = {r[0]: float(r[1]) for r in read_table(spark, small, "products").select("id_product", "preco").collect()}
    per = {}
    for r in rows:
        per.setdefault(r["compra_id"], []).append(r)
        assert r["id_pessoa"] in people
        assert r["valor"] == prices[r["id_product"]]
        assert "2022-01-01" <= r["compra_ts"].strftime("%Y-%m-%d") < "2023-01-01"
    assert len(per) <= 200
    assert all(1 <= len(v) <= 10 and len({(x["id_pessoa"], x["compra_ts"]) for x in v}) == 1 for v in per.values())


def test_same_rows_however_split(spark, small):
    a = gen.generate_purchase_lines(spark, small, n=50, seed=9).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = gen.generate_purchase_lines(spark, small, n=50, seed=9).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert bag(a) == bag(b)
    assert bag(a) != bag(gen.generate_purchase_lines(spark, small, n=50, seed=10).collect())


def test_dirty_sales_laws(spark, small):
    rows = gen.generate_dirty_sales(spark, small, number_of_rows=500, seed=1).collect()
    assert len(rows) == 500
    for r in rows:
        assert 0 <= r["id"] <= 10_000_000 and 0 <= r["user_id"] <= 100 and 1 <= r["product_qt"] <= 100
        assert r["country"] in synthetic.SALE_COUNTRIES
        assert float(r["value"]) == r["product_qt"] * synthetic.SALE_UNIT_COSTS[r["product_id"]]
        assert repr(float(r["value"])) == r["value"]


def test_nested_purchases_laws(spark, small):
    docs = gen.generate_nested_purchases(spark, small, rows=400, seed=5).collect()
    people = {tuple(r) for r in read_table(spark, small, "people").select("id_pessoa", "nome", "endereco").collect()}
    products = {
        (r[0], r[1], r[2], r[3])
        for r in read_table(spark, small, "products").select("id_product", "nome_do_produto", "preco", "peso").collect()
    }
    assert len(docs) == 400 and len({d["compra_id"] for d in docs}) == 400
    empty = 0
    for d in docs:
        assert (d["id_pessoa"], d["nome"], d["endereco"]) in people
        assert len(d["compras"]) <= 10
        empty += not d["compras"]
        for it in d["compras"]:
            assert (it["id_product"], it["nome_do_produto"], it["preço"], it["peso"]) in products
    assert 10 <= empty <= 70


def test_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 7).withColumn("k", F.col("id") * 3)
    got = synthetic.indexed(df, "k", parts=5).select("k", "_idx").orderBy("k").collect()
    assert [r["_idx"] for r in got] == list(range(len(got)))
