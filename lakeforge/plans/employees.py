"""Employee table: row-level changes, merges, versions, time travel, clones,
views and catalog tables.

Changes are DataFrame operators (:mod:`lakeforge.operators.changes`) whose
result is committed as a new version of a
:class:`~lakeforge.operators.versioned.VersionedTable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.change_feed import follow, publish_changes
from lakeforge.operators.changes import WhenMatched, WhenNotMatched, insert_new_rows
from lakeforge.operators.table_changes import delete_from_table, merge_into_table, update_table, upsert_table
from lakeforge.operators.versioned import VersionedTable, by_key
from lakeforge.session import fresh_dir, unique_name
from lakeforge.sources.tables import read_table, table_path

EMPLOYEE_DDL = "id BIGINT, name STRING, surname STRING, age INT, salary DOUBLE"

RAISE_CONDITION = "age >= 60"
RAISE_ASSIGNMENTS = {"salary": "salary * 1.1"}
YOUNG_CONDITION = "age < 20"


def employee_table(spark: SparkSession, data_dir: str, name: str = "employees") -> VersionedTable:
    """A new versioned table, divided by id, whose version 0 is created from the employees rows."""
    table = VersionedTable(spark, fresh_dir(spark, name))
    table.commit(read_table(spark, data_dir, "employees"), "CREATE TABLE AS SELECT", parts=by_key(["id"]))
    return table


def raise_salaries_in(table: VersionedTable) -> int:
    """Salaries of employees aged 60 or more grow by 10 percent (NULL age: unchanged)."""
    return update_table(table, RAISE_CONDITION, RAISE_ASSIGNMENTS)


def remove_young_from(table: VersionedTable) -> int:
    """Employees younger than 20 are deleted (NULL age stays)."""
    return delete_from_table(table, YOUNG_CONDITION)


def version_sequence(spark: SparkSession, data_dir: str) -> VersionedTable:
    """v0 create, v1 update, v2 delete, v3 merge of the staged updates, v4 restore to v0."""
    table = employee_table(spark, data_dir)
    raise_salaries_in(table)
    remove_young_from(table)
    upsert_table(table, read_table(spark, data_dir, "employee_updates"), ["id"])
    table.restore(0)
    return table


def employees_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that each version of the employee table changed, published for other systems.

    Three versions follow the first: a raise, a removal and a merge of staged changes. A copy of the first
    version is brought up to the last by the feed alone.
    """
    table = employee_table(spark, data_dir)
    copy = VersionedTable(spark, fresh_dir(spark, "employees_copy"))
    copy.commit(table.read(), "CREATE TABLE AS SELECT")
    raise_salaries_in(table)
    remove_young_from(table)
    upsert_table(table, read_table(spark, data_dir, "employee_updates"), ["id"])
    feed = publish_changes(table, fresh_dir(spark, "employees_feed"), ["id"])
    follow(copy, feed, ["id"])
    return feed


def employees_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise salaries of employees aged 60+ by 10 percent, committed as version 1."""
    table = employee_table(spark, data_dir)
    raise_salaries_in(table)
    return table.read()


def employees_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete employees younger than 20, committed as version 1."""
    table = employee_table(spark, data_dir)
    remove_young_from(table)
    return table.read()


def employees_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged employee changes: matched ids take the staged row, new ids are inserted."""
    table = employee_table(spark, data_dir)
    upsert_table(table, read_table(spark, data_dir, "employee_updates"), ["id"])
    return table.read()


def employees_merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged employees whose id is not in the table; existing rows are not rewritten."""
    table = employee_table(spark, data_dir)
    updates = read_table(spark, data_dir, "employee_updates")
    table.commit(insert_new_rows(table.read(), updates, ["id"]), "MERGE", mode="append",
                 parameters={"keys": ["id"], "clauses": "WHEN NOT MATCHED THEN INSERT *"})
    return table.read()


MULTI_CLAUSES = [
    WhenMatched("delete", condition="s.salary IS NULL"),
    WhenMatched("update"),
    WhenNotMatched(condition="s.age IS NOT NULL"),
]


def employees_merge_multi_clause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with delete, update and conditional insert clauses in one pass."""
    table = employee_table(spark, data_dir)
    updates = read_table(spark, data_dir, "employee_updates")
    merge_into_table(table, updates, ["id"], MULTI_CLAUSES)
    return table.read()


def merge_with_new_columns(table: VersionedTable, source: DataFrame, keys: list[str]) -> int:
    """Upsert ``source`` with schema evolution: new source columns widen the table."""
    return merge_into_table(table, source, keys, [WhenMatched("update"), WhenNotMatched()], schema_evolution=True)


def insert_values(table: VersionedTable, columns: list[str], rows: list[tuple]) -> int:
    """``INSERT INTO t (cols) VALUES ...``: append literal rows; other columns are NULL."""
    schema = table.latest().schema
    spark = table.spark
    typed = {f.name: f.dataType for f in schema.fields}
    literal = spark.createDataFrame(rows, ", ".join(f"`{c}` {typed[c].simpleString()}" for c in columns))
    full = literal.select(*[(F.col(f"`{f.name}`") if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in schema.fields])
    return table.commit(full, "WRITE", mode="append", parameters={"values": len(rows)})


def employees_read_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as of version 2 (after the update and the delete)."""
    return version_sequence(spark, data_dir).read(version=2)


def employees_read_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as of a time between the commits of versions 1 and 2: version 1."""
    table = version_sequence(spark, data_dir)
    t1, t2 = table.entry(1).commit_time, table.entry(2).commit_time
    return table.read(timestamp=t1 + (t2 - t1) / 2)


def employees_restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows after restoring version 0 as version 4."""
    return version_sequence(spark, data_dir).read()


def employees_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version, operation, row count and commit time of each version."""
    return version_sequence(spark, data_dir).history().select("version", "operation", "num_rows", "commit_time")


def employees_expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire every superseded version (retention 0 hours, with the safety override)."""
    table = version_sequence(spark, data_dir)
    report = table.expire(retention_hours=0, enforce_retention=False)
    return report.select("version", "status")


def employees_deep_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the table with its own files, merge updates into the source, sync the clone."""
    source = employee_table(spark, data_dir)
    clone_root = fresh_dir(spark, "employees_clone")
    source.deep_clone(clone_root)
    upsert_table(source, read_table(spark, data_dir, "employee_updates"), ["id"])
    return source.deep_clone(clone_root).read()


def employees_shallow_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-copy clone; delete employees under 30 from the clone only."""
    source = employee_table(spark, data_dir)
    clone = source.shallow_clone(fresh_dir(spark, "employees_shallow"))
    delete_from_table(clone, "age < 30")
    return clone.read()


def employees_top_earners_cte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-paid employee per age decade, via chained named subqueries.

    ``row_number() = 1`` per decade plans as a window group limit, which keeps
    only each task's top row per decade before the shuffle, so the few decade
    groups never gather all employees in one task.
    """
    view = unique_name("employees")
    read_table(spark, data_dir, "employees").createOrReplaceTempView(view)
    return spark.sql(f"""
        WITH known AS (
            SELECT id, name, surname, age, salary FROM {view}
            WHERE age IS NOT NULL AND salary IS NOT NULL),
        by_decade AS (
            SELECT CAST((age DIV 10) * 10 AS INT) AS decade, id, name, surname, salary FROM known),
        ranked AS (
            SELECT *, row_number() OVER (PARTITION BY decade ORDER BY salary DESC, id ASC) AS rn FROM by_decade)
        SELECT decade, id, name, surname, salary FROM ranked WHERE rn = 1""")


def employee_age_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, session and cross-session views over employees by age band.

    The stored view reads the raw Parquet path (a stored view cannot refer to
    a session view); the global view exposes the session view to other
    sessions as ``global_temp.<name>``. Returns the stored view UNION ALL the
    session view.
    """
    names = age_views(spark, data_dir)
    return spark.table(names["stored"]).union(spark.table(names["session"]))


def age_views(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Create the three age-band views; return their qualified names."""
    db = unique_name("lakeforge_views")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{fresh_dir(spark, db)}'")
    path = table_path(data_dir, "employees")
    stored = f"{db}.employees_40_plus"
    spark.sql(f"CREATE OR REPLACE VIEW {stored} AS SELECT * FROM parquet.`{path}` WHERE age >= 40")
    session = unique_name("employees_under_30")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {session} AS SELECT * FROM parquet.`{path}` WHERE age < 30")
    shared = unique_name("employees_under_30_shared")
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMP VIEW {shared} AS SELECT * FROM parquet.`{path}` WHERE age < 30")
    return {"stored": stored, "session": session, "global": f"global_temp.{shared}", "database": db}


def employees_create_empty_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a typed table twice (idempotent), load employees, read back, drop twice.

    The read-back is checkpointed to the shared folder before the drops, which
    remove the managed table's files.
    """
    db = unique_name("lakeforge_catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{fresh_dir(spark, db)}'")
    name = f"{db}.employees"
    create = f"CREATE TABLE IF NOT EXISTS {name} ({EMPLOYEE_DDL}) USING parquet"
    spark.sql(create)
    spark.sql(create)
    read_table(spark, data_dir, "employees").select("id", "name", "surname", "age", "salary").write.insertInto(name)
    spark.sql(create)
    result = spark.table(name).checkpoint(eager=True)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if spark.catalog.tableExists(name):
        raise RuntimeError(f"{name} should be gone after DROP TABLE")
    return result


def table_file_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage detail of the employee table after its version sequence.

    Format, version, file count and bytes come from the data folders of the
    current version (listed by Spark, file contents unread); the location is
    reported relative to the shared folder.
    """
    from lakeforge.operators.maintenance import table_detail
    return table_detail(version_sequence(spark, data_dir))


def employee_decade_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary totals per age decade through views built on CTEs.

    A stored view of employees with a known age; a second stored view defined
    by a CTE over the first; and a query that reads it through a CTE nested in
    a subquery. Views are inlined, so the filter and the aggregate run in one
    plan over the Parquet scan.
    """
    db = unique_name("lakeforge_views")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{fresh_dir(spark, db)}'")
    path = table_path(data_dir, "employees")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.employees_known_age AS "
              f"SELECT * FROM parquet.`{path}` WHERE age IS NOT NULL")
    spark.sql(f"""CREATE OR REPLACE VIEW {db}.decade_salaries AS
                  WITH by_decade AS (
                      SELECT CAST((age DIV 10) * 10 AS INT) AS decade, salary FROM {db}.employees_known_age)
                  SELECT decade, count(*) AS headcount, count(salary) AS paid_headcount,
                         round(sum(salary), 2) AS total_salary
                  FROM by_decade GROUP BY decade""")
    return spark.sql(f"""SELECT decade, headcount, paid_headcount, total_salary FROM (
                             WITH d AS (SELECT * FROM {db}.decade_salaries)
                             SELECT * FROM d)""")


# Reference SQL (DuckDB dialect) for the queries above.
_UPDATED = ("SELECT id, name, surname, age, CASE WHEN age >= 60 THEN salary * 1.1 ELSE salary END AS salary "
            "FROM employees")
_UPSERT = """
    SELECT COALESCE(u.id, e.id) AS id,
           CASE WHEN u.id IS NOT NULL THEN u.name ELSE e.name END AS name,
           CASE WHEN u.id IS NOT NULL THEN u.surname ELSE e.surname END AS surname,
           CASE WHEN u.id IS NOT NULL THEN u.age ELSE e.age END AS age,
           CASE WHEN u.id IS NOT NULL THEN u.salary ELSE e.salary END AS salary
    FROM employees e FULL OUTER JOIN employee_updates u ON e.id = u.id"""

EMPLOYEES_CHANGE_FEED_SQL = """
    WITH v0 AS (SELECT * FROM employees), v1 AS (""" + _UPDATED + """), v2 AS (SELECT * FROM v1 WHERE NOT coalesce(age < 20, false)),
    v3 AS (""" + _UPSERT.replace("FROM employees e", "FROM v2 e") + """),
    pairs AS (SELECT o AS old, n AS new, 1 AS version FROM v0 o FULL JOIN v1 n ON o.id = n.id
              UNION ALL SELECT o, n, 2 FROM v1 o FULL JOIN v2 n ON o.id = n.id
              UNION ALL SELECT o, n, 3 FROM v2 o FULL JOIN v3 n ON o.id = n.id),
    differing AS (SELECT * FROM pairs WHERE old IS DISTINCT FROM new)
    SELECT unnest(new), CASE WHEN old.id IS NULL THEN 'insert' ELSE 'update_postimage' END AS change_type, version::BIGINT AS version
    FROM differing WHERE new.id IS NOT NULL
    UNION ALL
    SELECT unnest(old), CASE WHEN new.id IS NULL THEN 'delete' ELSE 'update_preimage' END, version FROM differing WHERE old.id IS NOT NULL"""
EMPLOYEES_UPDATE_WHERE_SQL = _UPDATED
EMPLOYEES_DELETE_WHERE_SQL = "SELECT * FROM employees WHERE NOT coalesce(age < 20, false)"
EMPLOYEES_MERGE_UPSERT_SQL = _UPSERT
EMPLOYEES_MERGE_INSERT_ONLY_SQL = """
    SELECT * FROM employees UNION ALL
    SELECT * FROM employee_updates u WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = u.id)"""
EMPLOYEES_MERGE_MULTI_CLAUSE_SQL = """
    SELECT e.* FROM employees e WHERE NOT EXISTS (SELECT 1 FROM employee_updates u WHERE u.id = e.id)
    UNION ALL
    SELECT u.* FROM employee_updates u JOIN employees e ON e.id = u.id WHERE u.salary IS NOT NULL
    UNION ALL
    SELECT u.* FROM employee_updates u
    WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = u.id) AND u.age IS NOT NULL"""
EMPLOYEES_READ_VERSION_SQL = ("SELECT * FROM (" + _UPDATED + ") WHERE NOT coalesce(age < 20, false)")
EMPLOYEES_READ_AS_OF_TIME_SQL = _UPDATED
EMPLOYEES_RESTORE_VERSION_SQL = "SELECT * FROM employees"
EMPLOYEES_EXPIRE_SNAPSHOTS_SQL = """
    SELECT CAST(v AS BIGINT) AS version, CASE WHEN v = 4 THEN 'kept' ELSE 'removed' END AS status
    FROM range(5) t(v)"""
EMPLOYEES_DEEP_CLONE_SQL = _UPSERT
EMPLOYEES_SHALLOW_CLONE_SQL = "SELECT * FROM employees WHERE NOT coalesce(age < 30, false)"
EMPLOYEES_TOP_EARNERS_CTE_SQL = """
    SELECT CAST(trunc(age / 10) * 10 AS INT) AS decade, arg_min(id, (-salary, id)) AS id,
           arg_min(name, (-salary, id)) AS name, arg_min(surname, (-salary, id)) AS surname, max(salary) AS salary
    FROM employees WHERE age IS NOT NULL AND salary IS NOT NULL GROUP BY 1"""
EMPLOYEE_AGE_VIEWS_SQL = "SELECT * FROM employees WHERE age >= 40 UNION ALL SELECT * FROM employees WHERE age < 30"
EMPLOYEES_CREATE_EMPTY_TABLE_SQL = "SELECT * FROM employees"
EMPLOYEE_DECADE_VIEW_SQL = """
    SELECT CAST(trunc(age / 10) * 10 AS INT) AS decade, count(*) AS headcount, count(salary) AS paid_headcount,
           round(sum(salary), 2) AS total_salary
    FROM employees WHERE age IS NOT NULL GROUP BY 1"""
