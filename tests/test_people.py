"""People jobs: newest updates, upserts, access views, catalog tables and names."""

from __future__ import annotations

import pytest

from strata.functions import names
from strata.plans import people
from strata.sources import catalog
from tests.helpers import bag

PEOPLE = (
    "id_pessoa bigint, nome string, sobrenome string, idade bigint, sexo string, endereco string, login string, "
    "pais string, telefone string, update_date string"
)
UPDATES = "id_pessoa bigint, nome string, sobrenome string, telefone string, pais string, update_date string, source_file string"


@pytest.fixture()
def town(spark, tables):
    # Made-up people, logins and groups for the tests.
    ppl = spark.createDataFrame(
        [
            (1, "Ana", "Silva", 30, "f", "Rua A", "ana@x.example", "BR", "1", "2024-01-01 00:00:00"),
            (2, "Bia", "Lima", 41, "F", "Rua B", "bia@x.example", "US", "2", "2024-01-01 00:00:00"),
            (3, "Caio", None, -1, "", None, "caio x@x.example", "br", None, "2024-01-01 00:00:00"),
            (4, "Davi", "Reis", 999, "m", "Rua D", None, None, "4", "2024-01-01 00:00:00"),
            (5, "Eva", "Dias", 22, "X", "Rua E", "@x.example", "None", "5", "2024-01-01 00:00:00"),
            (6, "Fê", "Cruz", 50, "f", "Rua F", "fe", "MX", "6", "2024-01-01 00:00:00"),
        ],
        PEOPLE,
    )
    upd = spark.createDataFrame(
        [
            (1, "Ana", "Souza", "10", "BR", "2024-02-01 00:00:00", "b1"),
            (1, "Ana", "Velha", "11", "BR", "2024-01-15 00:00:00", "b1"),
            (1, "Ana", "Nula", "12", "BR", None, "b2"),
            (2, None, None, None, None, "2024-03-01 00:00:00", "b2"),
            (7, "Gil", "Novo", "77", "PE", None, "b3"),
        ],
        UPDATES,
    )
    members = spark.createDataFrame(
        [("br@x", "br_users"), ("us@x", "usa_users"), ("both@x", "br_users"), ("both@x", "usa_users"),
         ("boss@x", "admin"), ("Br@x", "usa_users"), ("br@x", "br_users")],
        "login string, group_name string",
    )
    groups = spark.createDataFrame(
        [("br_users", "BR", False), ("usa_users", "US", False), ("admin", None, True), ("latam_users", "PE", False)],
        "group_name string, country_code string, sees_all boolean",
    )
    lines = spark.createDataFrame(
        [("c1", 1, 10, None, 1.0, "BR", None), ("c2", None, 10, None, 2.0, "BR", None)],
        "compra_id string, id_pessoa bigint, id_product bigint, compra_ts timestamp, valor double, pais string, loaded_at timestamp",
    )
    return tables(people=ppl, people_updates=upd, group_members=members, group_countries=groups, purchase_lines=lines)


def test_latest_update_per_person(spark, town):
    got = {r["id_pessoa"]: (r["sobrenome"], r["update_date"]) for r in people.latest_person_update(spark, town).collect()}
    assert got == {1: ("Souza", "2024-02-01 00:00:00"), 2: (None, "2024-03-01 00:00:00"), 7: ("Novo", None)}


def test_upsert_is_idempotent(spark, town):
    once = people.people_upsert(spark, town)
    rows = {r["id_pessoa"]: r for r in once.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert (rows[1]["sobrenome"], rows[1]["telefone"], rows[1]["idade"]) == ("Souza", "10", 30)
    assert (rows[2]["nome"], rows[2]["login"]) == (None, "bia@x.example")
    assert (rows[7]["nome"], rows[7]["idade"], rows[7]["login"]) == ("Gil", None, None)
    from strata.session import read_table

    t = f"{catalog.scratch_namespace(spark, 'idem')}.people"
    ppl, upd = read_table(spark, town, "people"), read_table(spark, town, "people_updates")
    people.upsert_people(spark, ppl, upd, t, buckets=8)
    first = bag(spark.table(t).collect())
    people.upsert_people(spark, ppl, upd, t, buckets=8)
    assert bag(spark.table(t).collect()) == first


def test_upsert_rewrites_only_touched_buckets(spark, town):
    import os

    from strata.session import read_table

    t = f"{catalog.scratch_namespace(spark, 'touch')}.people"
    ppl = read_table(spark, town, "people")
    upd = read_table(spark, town, "people_updates").where("id_pessoa = 2")
    people.upsert_people(spark, ppl, upd.limit(0), t, buckets=8)
    location = catalog.table_location(spark, t).replace("file:", "")
    stamp = {d: os.path.getmtime(os.path.join(location, d)) for d in os.listdir(location) if d.startswith("_bucket=")}
    people.upsert_people(spark, ppl, upd, t, buckets=8)
    changed = {d for d in os.listdir(location) if d.startswith("_bucket=") and os.path.getmtime(os.path.join(location, d)) != stamp.get(d)}
    assert len(changed) == 1
    rows = {r["id_pessoa"]: r["update_date"] for r in spark.table(t).collect()}
    assert rows[2] == "2024-03-01 00:00:00" and len(rows) == 6


@pytest.mark.parametrize(
    "viewer,ids",
    [("br@x", [1]), ("us@x", [2]), ("both@x", [1, 2]), ("boss@x", [1, 2, 3, 4, 5, 6]), ("Br@x", [2]), ("nobody", [])],
)
def test_row_filter(spark, town, viewer, ids):
    got = sorted(r["id_pessoa"] for r in people.people_row_filtered_view(spark, town, viewer).collect())
    assert got == ids


def test_visible_rows_equal_the_view_per_login(spark, town):
    counts = {r["login"]: r["visible_rows"] for r in people.visible_rows_per_login(spark, town).collect()}
    assert set(counts) == {"br@x", "us@x", "both@x", "boss@x", "Br@x"}
    for login, n in counts.items():
        assert n == people.people_row_filtered_view(spark, town, login).count()


def test_stored_view_reads_current_user(spark, town):
    assert people.people_row_filtered_view(spark, town).count() == 0


def test_masked_view(spark, town):
    import hashlib

    masked = {r["compra_id"]: r["user_ref"] for r in people.purchases_masked_view(spark, town, "us@x").collect()}
    assert masked == {"c1": hashlib.sha256(b"sal1").hexdigest(), "c2": None}
    plain = {r["compra_id"]: r["user_ref"] for r in people.purchases_masked_view(spark, town, "boss@x").collect()}
    assert plain == {"c1": "1", "c2": None}


def test_schema_names(spark, town):
    got = {r["id_pessoa"]: r["schema_name"] for r in people.user_schema_names(spark, town).collect()}
    assert got == {1: "ana_schema", 2: "bia_schema", 3: None, 4: None, 5: None, 6: None}


def test_namespace_create_and_drop(spark, tmp_path):
    catalog.ensure_namespace(spark, "ana_schema_t", str(tmp_path / "ana.db"))
    catalog.ensure_namespace(spark, "ana_schema_t")
    spark.range(3).write.format("parquet").saveAsTable("ana_schema_t.t")
    assert catalog.namespace_location(spark, "ana_schema_t").endswith("ana.db")
    catalog.drop_namespace(spark, "ana_schema_t")
    assert not spark.catalog.databaseExists("ana_schema_t")


def test_rename_mapping_chains_and_rejects_repeats(spark, town):
    got = [r["name"] for r in people.rename_by_mapping(spark, town).orderBy("position").collect()]
    assert got[:3] == ["person_id", "first_name", "sobrenome"]
    with pytest.raises(names.BadColumnNames):
        people.rename_by_mapping(spark, town, {"nome": "sobrenome"})


def test_sanitize_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a b", "Preço (R$)", "x=\ty"])
    assert names.sanitize_column_names(df).columns == ["ab", "PreçoR$", "xy"]
    with pytest.raises(names.BadColumnNames):
        names.sanitize_column_names(spark.createDataFrame([(1, 2)], ["a b", "ab"]))
    with pytest.raises(names.BadColumnNames):
        names.sanitize_column_names(spark.createDataFrame([(1,)], ["()"]))


def test_catalog_save_modes(spark, town):
    created = people.people_table_create_append(spark, town)
    assert created.count() == 12
    over = people.people_table_overwrite(spark, town)
    assert over.columns == ["id_pessoa", "nome", "sobrenome", "telefone", "pais", "update_date", "source_file"]
    assert over.count() == 5
    assert people.people_table_write_ignore(spark, town).count() == 6


def test_append_with_other_columns_fails(spark, town):
    from strata.session import read_table

    t = f"{catalog.scratch_namespace(spark, 'app')}.people"
    catalog.create(read_table(spark, town, "people"), t)
    with pytest.raises(catalog.SchemaMismatchError):
        catalog.append(read_table(spark, town, "people_updates"), t)
    assert spark.table(t).count() == 6


def test_describe_external_and_managed(spark, town):
    desc = {r["col_name"]: (r["data_type"], r["comment"]) for r in people.people_table_describe(spark, town).collect()}
    assert desc["id_pessoa"] == ("bigint", "Unique person id")
    assert desc["nome"] == ("string", None)
    assert people.people_external_table(spark, town).count() == 6
    life = people.managed_table_lifecycle(spark, town).first()
    assert (life["rows"], life["under_namespace"], life["data_removed"]) == (6, True, True)


def test_orders_table_definition(spark, tables):
    from strata.plans import orders
    from tests.feed_sim import FEED_DDL, simulate

    d = tables(order_feed=spark.createDataFrame(simulate(versions=2)[0], FEED_DDL))
    rows = orders.orders_table_define(spark, d).collect()
    assert [(r["col_name"], r["data_type"]) for r in rows] == [(n, t) for n, t, _ in orders.ORDERS_TABLE_COLUMNS]
    assert [r["comment"] for r in rows] == [c for _, _, c in orders.ORDERS_TABLE_COLUMNS]
