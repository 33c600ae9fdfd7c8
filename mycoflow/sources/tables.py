"""Table schemas and readers.

Every table is read with its declared schema, so a changed or corrupt file fails at the
scan instead of silently changing a type, and Parquet column pruning and filter pushdown
apply as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "timestamp": T.TimestampType(), "date": T.DateType(), "double": T.DoubleType(),
          "boolean": T.BooleanType()}


def _schema(spec: str) -> T.StructType:
    """StructType from ``"name type, ..."`` with flat types (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


# Declared schemas of the catalogue, the service snapshots and the request logs.
SCHEMAS: dict[str, T.StructType] = {
    "mushroom": _schema(
        "id string, class string, cap_shape string, cap_surface string, cap_color string, "
        "bruises string, season string, gill_color string, odor string, habitat string"),
    "specimens": _schema(
        "id string, species string, genus string, chemical_composition string, phenotype_data string"),
    "users": _schema("id string, user_name string, email string, password string"),
    "recommendations": _schema(
        "id string, from_user_id string, to_user_id string, mushroom_id string, status string, "
        "note string, created_at timestamp, updated_at timestamp"),
    "events_recommendation": _schema(
        "id string, recommendation_id string, status string, created_at timestamp"),
    "signups": _schema("request_id bigint, ts timestamp, body string"),
    "deletions": _schema("request_id bigint, ts timestamp, user_id string"),
    "proposals": _schema("request_id bigint, ts timestamp, actor_id string, body string"),
    "commands": _schema("request_id bigint, ts timestamp, actor_id string, body string"),
    "specimen_identifications": _schema("specimen_id string, mushroom_id string"),
    "command_attempts": _schema("attempt_id bigint, request_id bigint, client_id bigint, sent_at timestamp"),
}


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None,
               declared: bool = True) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema.

    With ``declared=False`` (and no ``schema``) the table's own stored schema is used,
    every column in stored order, as raw landing needs.
    """
    if schema is None and declared:
        schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              predicates: list[str] | None = None, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read a whole relational table over JDBC.

    A single JDBC partition reads the table through one connection on one executor;
    pass ``predicates`` (one per partition, e.g. ranges of a hashed key, which suits UUID
    keys) or a numeric/date ``partition_column`` with bounds to read in parallel.
    Credentials are the caller's, passed in ``properties``.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def plan_key_ranges(spark: SparkSession, url: str, table: str, key: str, parts: int,
                    properties: dict | None = None, longest: int = 16) -> list[str]:
    """Predicates that cut a relational table into about ``parts`` ranges of a text key.

    ``key`` is SQL of the database, such as ``"id"`` or ``CAST(id AS VARCHAR(36))``. The database
    counts its rows by the beginning of the key, by more characters until no beginning holds much more
    than one part, and sorts the beginnings in its own order. Each row, also one without a key,
    meets exactly one predicate.
    """
    if parts < 2:
        return ["1 = 1"]
    for length in range(1, longest + 1):
        head = f"SUBSTR({key}, 1, {length})"
        query = f"(SELECT {head} AS h, COUNT(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {head} ORDER BY 1) counts"
        counts = [tuple(r) for r in spark.read.jdbc(url, query, properties=dict(properties or {})).collect()]
        total = sum(n for _, n in counts)
        if len(counts) >= 20 * parts or all(n * parts <= 1.5 * total for _, n in counts):
            break
    bounds, held = [], 0
    for head, n in counts:
        if held and (held + n / 2) * parts > total:
            bounds.append("'" + head.replace("'", "''") + "'")
            held = 0
        held += n
    if not bounds:
        return ["1 = 1"]
    return ([f"{key} < {bounds[0]} OR {key} IS NULL"]
            + [f"{key} >= {low} AND {key} < {high}" for low, high in zip(bounds, bounds[1:])]
            + [f"{key} >= {bounds[-1]}"])


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a (possibly partitioned) Parquet folder, recovering partition columns.

    Pass ``schema`` when the folder may be empty: an empty partitioned write leaves no
    footer to infer the schema from.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
