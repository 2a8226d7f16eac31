"""People jobs: update batches and upserts, catalog tables over people, access views,
namespace names and column renaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import access
from strata.operators import mutations as mu
from strata.operators import relational as rel
from strata.functions import names
from strata.session import prepare, read_table, shared_root, work_dir
from strata.sources import catalog, fs
from strata.streaming.runs import range_groups

PEOPLE_COLUMNS = [
    "id_pessoa", "nome", "sobrenome", "idade", "sexo", "endereco", "login", "pais", "telefone", "update_date",
]
UPDATE_COLUMNS = ["id_pessoa", "nome", "sobrenome", "telefone", "pais", "update_date", "source_file"]


def read_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw people table."""
    prepare(spark)
    return read_table(spark, tables_dir, "people").select(*PEOPLE_COLUMNS)


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw person update batches."""
    prepare(spark)
    return read_table(spark, tables_dir, "people_updates").select(*UPDATE_COLUMNS)


# -- update batches ---------------------------------------------------------------------
def latest_person_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest update row per person (update_date as text, null oldest)."""
    return rel.latest_per_key(read_updates(spark, tables_dir), ["id_pessoa"], "update_date")


def people_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each person's newest update into people; unmatched updates become new people.

    The target table is created on the first run and merged after; merging
    the same batch again leaves it as it is.
    """
    table = f"{catalog.scratch_namespace(spark, 'people')}.people"
    ppl = read_people(spark, tables_dir)
    upsert_people(spark, ppl, read_updates(spark, tables_dir), table, buckets=catalog.bucket_count(ppl.count()))
    return spark.table(table).select(*PEOPLE_COLUMNS)


BUCKET = "_bucket"


def person_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("id_pessoa")), F.lit(buckets)).cast("int")


def upsert_people(spark: SparkSession, people: DataFrame, updates: DataFrame, table: str, buckets: int = 64) -> None:
    """Create ``table`` from people if missing, then merge the newest update per person.

    The table is stored in folders by a hash bucket of ``id_pessoa``; a merge
    reads and rewrites only the buckets holding the batch's people (dynamic
    partition overwrite from a staged result), however large the table.
    """
    if not spark.catalog.tableExists(table):
        catalog.create_partitioned(people.withColumn(BUCKET, person_bucket(buckets)), table, BUCKET)
        catalog.set_property(spark, table, "strata.buckets", str(buckets))
    stored = spark.table(table)
    n = int(catalog.get_property(spark, table, "strata.buckets"))
    newest = rel.latest_per_key(updates, ["id_pessoa"], "update_date").withColumn(BUCKET, person_bucket(n))
    touched = [r[0] for r in newest.select(BUCKET).distinct().collect()]
    current = stored.where(F.col(BUCKET).isin(touched)).select(*PEOPLE_COLUMNS)
    taken = ["nome", "sobrenome", "telefone", "pais", "update_date"]
    kept = [c for c in PEOPLE_COLUMNS if c not in taken and c != "id_pessoa"]
    source = current.select("id_pessoa", *kept).join(newest.select("id_pessoa", *taken), "id_pessoa", "right")
    state, _ = mu.merge_upsert(current, source.select(*PEOPLE_COLUMNS), ["id_pessoa"])
    # Spark will not overwrite partitions it is reading: stage the merged buckets first.
    stage = work_dir(spark, "people-merge")
    state.withColumn(BUCKET, person_bucket(n)).write.parquet(stage)
    catalog.replace_partitions(spark, table, spark.read.parquet(stage), BUCKET, touched)


# -- history of every person's record -------------------------------------------------------
STATE_COLUMNS = ["id_pessoa", "nome", "sobrenome", "telefone", "pais", "update_date"]
HISTORY_COLUMNS = ["id_pessoa", "nome", "sobrenome", "telefone", "pais", "valid_from", "valid_to", "is_current"]


def record_periods(states: DataFrame) -> DataFrame:
    """Each state of a record with the time it was valid in; of states with the same date one counts, null is the oldest."""
    one = states.groupBy("id_pessoa", "update_date").agg(F.max(F.struct("nome", "sobrenome", "telefone", "pais")).alias("s"))
    later = F.lead("update_date").over(Window.partitionBy("id_pessoa").orderBy(F.asc_nulls_first("update_date")))
    periods = one.select("id_pessoa", "s.*", F.col("update_date").alias("valid_from"), later.alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull()).select(HISTORY_COLUMNS)


def add_states(spark: SparkSession, table: str, states: DataFrame, buckets: int = 1) -> None:
    """Add a load of record states to a stored history, which the first load creates.

    Only the people of the load are worked out anew: a late state splits the period it falls
    into. Of those periods only the ones that differ change the table, and only in their buckets.
    """
    if not spark.catalog.tableExists(table):
        catalog.create_partitioned(record_periods(states).withColumn(BUCKET, person_bucket(buckets)), table, BUCKET)
        catalog.set_property(spark, table, "strata.buckets", str(buckets))
        return
    n = int(catalog.get_property(spark, table, "strata.buckets"))

    def merged(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        old = stored.join(states.select("id_pessoa").distinct(), "id_pessoa", "left_semi")
        new = record_periods(old.withColumnRenamed("valid_from", "update_date").select(STATE_COLUMNS).unionByName(states.select(STATE_COLUMNS))).withColumn(BUCKET, person_bucket(n))
        weights = new.withColumn("n", F.lit(1)).unionByName(old.withColumn("n", F.lit(-1))).groupBy(*new.columns).agg(F.sum("n").alias("n")).where("n <> 0")
        return stored, weights.withColumn("_change_type", F.when(F.col("n") > 0, "insert").otherwise("delete")).drop("n")

    catalog.change(spark, table, merged)


def people_change_history(spark: SparkSession, tables_dir: str, loads: int = 3) -> DataFrame:
    """The history of all people, from the master table and then the update files, load by load."""
    people, updates = read_people(spark, tables_dir), read_updates(spark, tables_dir)
    table = f"{catalog.scratch_namespace(spark, 'history')}.people_history"
    add_states(spark, table, people.select(STATE_COLUMNS), catalog.bucket_count(people.count()))
    tagged = rel.join_null_safe(updates, range_groups(updates, "source_file", loads), "source_file")
    for load in range(loads):
        add_states(spark, table, tagged.where(F.col("_group") == load).select(STATE_COLUMNS))
    return spark.table(table).select(HISTORY_COLUMNS)


# -- catalog tables ---------------------------------------------------------------------
def people_table_create_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a people table once (a second create fails), then append a second load."""
    people = read_people(spark, tables_dir)
    table = f"{catalog.scratch_namespace(spark, 'create')}.people"
    catalog.create(people, table)
    try:
        catalog.create(people, table)
    except AnalysisException as e:
        if "ALREADY_EXISTS" not in (e.getCondition() or ""):
            raise
    else:
        raise AssertionError("a second create of an existing table must fail")
    catalog.append(people, table)
    return spark.table(table)


def people_table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite under the same schema, refuse a schema change, then replace rows and schema."""
    people, updates = read_people(spark, tables_dir), read_updates(spark, tables_dir)
    table = f"{catalog.scratch_namespace(spark, 'overwrite')}.people"
    catalog.create(people, table)
    catalog.overwrite(catalog.conform(updates, people.schema), table)
    try:
        catalog.overwrite(updates, table)
    except catalog.SchemaMismatchError:
        pass
    else:
        raise AssertionError("an overwrite with another schema must fail unless asked")
    catalog.overwrite(updates, table, replace_schema=True)
    return spark.table(table)


def people_table_write_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write people to a missing table, then an ignore-mode write of updates changes nothing."""
    table = f"{catalog.scratch_namespace(spark, 'ignore')}.people"
    catalog.write_ignore(read_people(spark, tables_dir), table)
    catalog.write_ignore(read_updates(spark, tables_dir), table)
    return spark.table(table)


def people_table_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save people as a table, document it, and describe its columns as rows."""
    table = f"{catalog.scratch_namespace(spark, 'describe')}.people"
    catalog.create(read_people(spark, tables_dir), table)
    catalog.comment_column(spark, table, "id_pessoa", "Unique person id")
    catalog.comment_column(spark, table, "pais", "Country code")
    catalog.comment_table(spark, table, "Customer master, one row per person")
    return catalog.describe(spark, table)


def people_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register people files at a folder as an external table; dropping it keeps the files."""
    folder = work_dir(spark, "people-files")
    read_people(spark, tables_dir).write.parquet(folder)
    table = f"{catalog.scratch_namespace(spark, 'external')}.people"
    catalog.register_external(spark, table, folder)
    through_table = spark.table(table)
    through_table.count()
    catalog.drop(spark, table)
    if not fs.exists(spark, folder):
        raise AssertionError("dropping an external table must keep its files")
    return spark.read.parquet(folder)


def managed_table_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a managed table under a namespace's folder, then drop it with its data.

    Returns one row: rows written, whether the data sat under the namespace's
    folder, and whether the files were gone after the drop.
    """
    ns = catalog.scratch_namespace(spark, "managed")
    table = f"{ns}.people"
    catalog.create(read_people(spark, tables_dir), table)
    location = catalog.table_location(spark, table)
    under = location.rstrip("/").startswith(catalog.namespace_location(spark, ns).rstrip("/"))
    rows = spark.table(table).count()
    catalog.drop(spark, table)
    gone = not fs.exists(spark, location)
    return spark.createDataFrame([(table, rows, under, gone)], "table_name string, rows bigint, under_namespace boolean, data_removed boolean")


# -- access views -----------------------------------------------------------------------
def _register_sources(spark: SparkSession, tables_dir: str, names_: list[str]) -> str:
    """Register raw tables as external catalog tables so stored views can read them."""
    prepare(spark)
    ns = catalog.scratch_namespace(spark, "access")
    for n in names_:
        catalog.register_external(spark, f"{ns}.{n}", f"{tables_dir.rstrip('/')}/{n}.parquet")
    return ns


def people_row_filtered_view(spark: SparkSession, tables_dir: str, viewer: str | None = None) -> DataFrame:
    """People rows the viewer's groups allow; by default the viewer is the session's user.

    A stored view with ``current_user()`` is created; an explicit viewer runs
    the same SQL with the login bound as a value.
    """
    ns = _register_sources(spark, tables_dir, ["people", "group_members", "group_countries"])
    src = dict(people=f"{ns}.people", members=f"{ns}.group_members", countries=f"{ns}.group_countries")
    spark.sql(f"CREATE VIEW {ns}.people_visible AS {access.row_filter_sql(**src)}")
    if viewer is None:
        return spark.table(f"{ns}.people_visible")
    return spark.sql(access.row_filter_sql(**src, viewer=":viewer"), args={"viewer": viewer})


def visible_rows_per_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people rows each login with a group may see."""
    prepare(spark)
    return access.visible_rows_per_login(
        read_people(spark, tables_dir),
        read_table(spark, tables_dir, "group_members"),
        read_table(spark, tables_dir, "group_countries"),
    )


def purchases_masked_view(spark: SparkSession, tables_dir: str, viewer: str | None = None, salt: str = "sal") -> DataFrame:
    """Purchase lines with the buyer id shown to admins and a salted SHA-256 to others."""
    ns = _register_sources(spark, tables_dir, ["purchase_lines", "group_members", "group_countries"])
    src = dict(lines=f"{ns}.purchase_lines", members=f"{ns}.group_members", countries=f"{ns}.group_countries")
    spark.sql(f"CREATE VIEW {ns}.purchases_masked AS {access.masked_sql(**src, salt=_sql_text(salt))}")
    if viewer is None:
        return spark.table(f"{ns}.purchases_masked")
    return spark.sql(access.masked_sql(**src, salt=":salt", viewer=":viewer"), args={"viewer": viewer, "salt": salt})


def _sql_text(value: str) -> str:
    """A SQL string literal holding value."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# -- names ------------------------------------------------------------------------------
def user_namespace(spark: SparkSession, user: str) -> str:
    """The private namespace of a login, created under the shared folder if missing; ``catalog.drop_namespace`` removes it with its tables."""
    name = spark.range(1).select(names.schema_name(F.lit(user))).first()[0]
    if name is None:
        raise ValueError(f"{user!r} gives no namespace name")
    catalog.ensure_namespace(spark, name, f"{shared_root(spark)}/strata/warehouse/{name}.db")
    return name


def user_schema_names(spark: SparkSession, tables_dir: str, create_for: Sequence[str] = (), drop_for: Sequence[str] = ()) -> DataFrame:
    """Each person's private namespace name: the login before '@' plus '_schema'.

    The namespaces of the logins in ``create_for`` are created if missing; those of ``drop_for``
    are dropped with their tables.
    """
    for user in create_for:
        user_namespace(spark, user)
    for user in drop_for:
        catalog.drop_namespace(spark, user_namespace(spark, user))
    people = read_people(spark, tables_dir)
    return people.select("id_pessoa", names.schema_name("login").alias("schema_name"))


DEFAULT_MAPPING = {"id_pessoa": "id", "nome": "first_name", "id": "person_id", "missing": "x"}


def rename_by_mapping(spark: SparkSession, tables_dir: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename people's columns pair by pair; report the resulting names by position."""
    renamed = names.rename_by_mapping(read_people(spark, tables_dir), mapping or DEFAULT_MAPPING)
    return names.column_listing(spark, renamed)


# -- expected-result SQL (DuckDB dialect, raw tables as views under their names) ----------------------
VISIBLE_ROWS_PER_LOGIN_SQL = """
SELECT l.login,
       CAST((SELECT COUNT(*) FROM people p
             WHERE EXISTS (SELECT 1 FROM group_members m JOIN group_countries g ON m.group_name = g.group_name
                           WHERE m.login = l.login AND (g.sees_all OR g.country_code = p.pais))) AS BIGINT) AS visible_rows
FROM (SELECT DISTINCT login FROM group_members) l
"""

# The session user of a batch job belongs to no group, so every id is masked.
PURCHASES_MASKED_VIEW_SQL = """
SELECT compra_id, CASE WHEN id_pessoa IS NULL THEN NULL ELSE sha256('sal' || CAST(id_pessoa AS VARCHAR)) END AS user_ref,
       id_product, compra_ts, valor, pais, loaded_at
FROM purchase_lines
"""

USER_SCHEMA_NAMES_SQL = """
SELECT id_pessoa,
       CASE WHEN strpos(login, '@') > 1 AND NOT regexp_matches(split_part(login, '@', 1), '\\s')
            THEN split_part(login, '@', 1) || '_schema' END AS schema_name
FROM people
"""

PEOPLE_SQL = "SELECT * FROM people"
PEOPLE_TWICE_SQL = "SELECT * FROM people UNION ALL SELECT * FROM people"
PEOPLE_UPDATES_SQL = "SELECT * FROM people_updates"

PEOPLE_CHANGE_HISTORY_SQL = """
WITH s AS (
  SELECT id_pessoa, update_date, MAX({'a': nome, 'b': sobrenome, 'c': telefone, 'd': pais}) AS r
  FROM (SELECT id_pessoa, nome, sobrenome, telefone, pais, update_date FROM people
        UNION ALL SELECT id_pessoa, nome, sobrenome, telefone, pais, update_date FROM people_updates)
  GROUP BY 1, 2
)
SELECT id_pessoa, r.a AS nome, r.b AS sobrenome, r.c AS telefone, r.d AS pais, update_date AS valid_from,
       LEAD(update_date) OVER w AS valid_to, LEAD(update_date) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY id_pessoa ORDER BY update_date NULLS FIRST)
"""
