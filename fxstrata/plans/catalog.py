"""Register a store as SQL tables and views that persist for the lifetime of the session's catalog.

The tables point to the store's directories instead of a fixed list of files, so later sessions see
all prior commits from any writer. A session that has already read a table caches its file listing
until it runs REFRESH TABLE.
"""

import re

from fxstrata.functions.payloads import END_MARKER, LEADING_NUMBER
from fxstrata.operators.gold import MOVING_AVERAGE_ROWS
from fxstrata.schemas import AGGREGATED_RATES, INPUT_TABLES, STRING, schema
from fxstrata.sources.files import Location
from fxstrata.store import TABLES, RateStore

_APPEND_TABLE_SQL = "SELECT {columns} FROM ({files})"

_KEYED_TABLE_SQL = """
SELECT {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_code ORDER BY version DESC) AS recency
    FROM ({files})
    WHERE version >= (SELECT coalesce(max(version), 0) FROM ({files}) WHERE change_type IS NULL))
WHERE recency = 1 AND change_type IS DISTINCT FROM 'delete'
"""

_VERSION_SQL = "int(regexp_extract(_metadata.file_path, '/([0-9]+)-[^/]+/[^/]+$'))"

_CLEANED_RATES_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY fetch_date, base_currency ORDER BY inserted_at DESC, id DESC) AS recency
    FROM {{namespace}}.raw_rates
)
SELECT fetch_date AS date, base_currency, target_currency, exchange_rate,
    inserted_at AS load_timestamp
FROM ranked
LATERAL VIEW explode(array(try_parse_json('[' || raw_json || ',"{END_MARKER}"]'))) AS parsed
LATERAL VIEW explode(try_variant_get(parsed, '$[0].rates', 'map<string, variant>'))
    AS target_currency, quoted
LATERAL VIEW explode(array(coalesce(
    try_cast(to_json(quoted) AS DOUBLE),
    if(to_json(quoted) = 'true', 1D, NULL),
    try_cast(regexp_extract(string(try_cast(quoted AS BINARY)), r'{LEADING_NUMBER}') AS DOUBLE)
))) AS exchange_rate
WHERE recency = 1 AND try_variant_get(parsed, '$[1]', 'string') = '{END_MARKER}'
    AND exchange_rate > 0 AND exchange_rate < double('inf')
"""

_AGGREGATED_RATES_SQL = f"""
WITH metrics AS (
    SELECT *,
        round((exchange_rate - lag(exchange_rate) OVER pair)
            / lag(exchange_rate) OVER pair * 100, 4) AS rate_change_pct,
        round(avg(exchange_rate) OVER (PARTITION BY base_currency, target_currency ORDER BY date
            ROWS {MOVING_AVERAGE_ROWS - 1} PRECEDING), 6) AS seven_day_avg
    FROM {{namespace}}.cleaned_rates
    WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY date)
), targets AS (
    SELECT currency_code AS target_currency, name AS target_currency_name,
        symbol AS target_currency_symbol, country AS target_currency_country
    FROM {{namespace}}.dim_currencies
)
SELECT {", ".join(AGGREGATED_RATES.names)}
FROM metrics
LEFT JOIN targets USING (target_currency)
LEFT JOIN {{namespace}}.dim_dates USING (date)
"""


def register_in_catalog(store: RateStore, namespace: str) -> None:
    """Register the store's three tables and two views as `namespace.NAME` for any session to query.

    Registering again updates the definitions. The tables are external, so dropping a table, a
    view or the whole namespace does not affect the store's data.
    """
    if not re.fullmatch(r"\w+(\.\w+)*", namespace):
        raise ValueError(f"not a plain SQL name: {namespace!r}")
    spark, views = store.spark, {}
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, table in zip(TABLES, (store.bronze, store.currencies, store.calendar)):
        table.create()
        commits_table = _create_external_table(
            store, namespace, name, table.folder, "files"
        )
        source_queries = [f"SELECT *, {_VERSION_SQL} AS version FROM {commits_table}"]
        if table.origin:
            origin_table = _create_external_table(
                store, namespace, name, table.origin, "origin"
            )
            source_queries.append(f"SELECT *, 1 FROM {origin_table}")
        statement = _KEYED_TABLE_SQL if table is store.currencies else _APPEND_TABLE_SQL
        columns = ", ".join(INPUT_TABLES[name].names)
        views[name] = statement.format(
            columns=columns, files=" UNION ALL ".join(source_queries)
        )
    views["cleaned_rates"] = _CLEANED_RATES_SQL.format(namespace=namespace)
    views["aggregated_rates"] = _AGGREGATED_RATES_SQL.format(namespace=namespace)
    for name, statement in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {statement}")


def _create_external_table(
    store: RateStore, namespace: str, table: str, folder: str, suffix: str
) -> str:
    """Create an external table over all files under `folder` and return its qualified name."""
    name = f"{namespace}.{table}_{suffix}"
    path = Location(store.spark, folder).qualified()
    location = "LOCATION '{}'".format(re.sub(r"['\\]", r"\\\g<0>", path))
    columns = schema(INPUT_TABLES[table], change_type=STRING).toDDL()
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup true) {location}"
    )
    store.spark.sql(f"ALTER TABLE {name} SET {location}")
    return name
