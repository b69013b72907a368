"""Expected results for the queries that read delivered workbooks.

DuckDB cannot open workbooks, so the test suite's reference reader decodes the deliveries first. The
SQL here then applies the same shared views that are used for exported cells.
"""

from functools import cache

from depotflow.queries.sql import with_views
from depotflow.schemas import DELIVERIES
from tests.frames import create_arrow_table, read_records
from tests.workbooks import read_workbook

DECODED_CELLS_SCHEMA = "delivery_id bigint, sheet_idx int, sheet_name string, row_idx int, col_idx int, kind string, val string"
FERRY_PATH_PATTERN = r"'ferry/HC\d+ \d{1,2}\.\d{4}\.xlsx'"
ACCEPTED_PATH_FILTER = rf"(regexp_full_match(file_path, '(grids|dispatch)/[^/]*\.xlsx') OR regexp_full_match(file_path, {FERRY_PATH_PATTERN}))"
LATEST_DELIVERY_FILTER = (
    "delivery_id IN (SELECT max(delivery_id) FROM workbook_files GROUP BY file_path)"
)
SELECT_WITH_FILE_NAME = "SELECT * REPLACE (split_part(file_path, '/', 2) AS file_path)"

# Replacements for the cell table: either the latest delivery per path, or every delivery under a unique path.
LATEST_CELLS_SQL = f"""
    SELECT file_path, decoded.* EXCLUDE (delivery_id) FROM decoded JOIN workbook_files USING (delivery_id)
    WHERE {ACCEPTED_PATH_FILTER} AND {LATEST_DELIVERY_FILTER}"""
UNIQUE_PATHS_SQL = f"""
    SELECT *, sha256(file_bytes) AS sha256, regexp_replace(file_path, '(\\d{{4}})?.xlsx$',
        lpad((row_number() OVER (ORDER BY delivery_id))::VARCHAR, 4, '0') || '.xlsx') AS own_path
    FROM workbook_files WHERE {ACCEPTED_PATH_FILTER}"""
ALL_CELLS_SQL = "SELECT own_path AS file_path, decoded.* EXCLUDE (delivery_id) FROM decoded JOIN taken USING (delivery_id)"

LOADED_RECORDS_SQL = """
    SELECT * FROM grid_records JOIN grid_statuses USING (file_path, sheet_idx)
    WHERE status = 'loaded' AND length(route) <= 10 AND block_number IS NOT NULL AND riders IS NOT NULL"""

LATEST_DELIVERY_STATEMENTS = {
    "decode_workbook_cells": """
        SELECT decoded.* FROM decoded JOIN workbook_files USING (delivery_id)
        WHERE row_idx >= 0 AND file_path LIKE '%.xlsx'""",
    "scan_workbook_cells": f"{SELECT_WITH_FILE_NAME} FROM workbook_cells WHERE row_idx >= 0 AND file_path LIKE 'ferry/%'",
    "require_date_header": f"{SELECT_WITH_FILE_NAME} FROM grid_statuses",
    "first_file_wins": f"{SELECT_WITH_FILE_NAME} FROM ferry_totals",
    "ingest_files_once": f"""
        SELECT split_part(file_path, '/', 2) AS file_name, sha256(file_bytes) AS sha256
        FROM workbook_files JOIN grid_statuses USING (file_path)
        WHERE {LATEST_DELIVERY_FILTER} GROUP BY ALL HAVING bool_and(status <> 'failed')""",
    "workbook_inbox_manifest": rf"""
        SELECT file_path, count(*) OVER path AS deliveries, count(DISTINCT file_bytes) OVER path AS versions,
            delivery_id, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256,
            CASE WHEN {ACCEPTED_PATH_FILTER} THEN split_part(file_path, '/', 1) END AS loader,
            CASE WHEN loader = 'ferry' THEN regexp_extract(file_path, '\d+')::BIGINT END AS route_id,
            (SELECT max(sheet_idx) + 1 FROM decoded WHERE delivery_id = f.delivery_id) AS sheets
        FROM workbook_files f WINDOW path AS (PARTITION BY file_path)
        QUALIFY delivery_id = max(delivery_id) OVER path""",
    "load_ridership_grids": f"""
        WITH winners AS (
            SELECT service_date, route, block_number,
                last(riders ORDER BY file_path, sheet_idx, row_idx, col_idx) AS riders
            FROM ({LOADED_RECORDS_SQL}) GROUP BY ALL)
        SELECT * FROM winners
        UNION ALL SELECT * FROM stored_block_riders ANTI JOIN winners USING (service_date, route, block_number)""",
    "load_operator_assignments": "SELECT * FROM operators_after_append",
    "load_ferry_ridership": "SELECT * FROM ferry_riders_after_upsert",
}

TABLES_AFTER_LOADS = [
    ("stored_arrivals", "service_date", "SELECT * FROM arrivals_after_load"),
    ("stored_runtimes", "starttime", "SELECT * FROM runtimes_after_load"),
    ("stored_stop_counts", "counted_at", "SELECT * FROM stop_counts_after_load"),
    (
        "stored_block_riders",
        "service_date",
        LATEST_DELIVERY_STATEMENTS["load_ridership_grids"],
    ),
    (
        "stored_operators",
        "service_date",
        LATEST_DELIVERY_STATEMENTS["load_operator_assignments"],
    ),
    (
        "stored_ferry_riders",
        "service_date",
        LATEST_DELIVERY_STATEMENTS["load_ferry_ridership"],
    ),
]
LATEST_DELIVERY_STATEMENTS["nightly_load_all"] = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before, count(*) AS rows_after,
        count(DISTINCT {date_column}::DATE) AS days_after, max({date_column}::DATE) AS last_day FROM ({loaded_sql})"""
    for table, date_column, loaded_sql in TABLES_AFTER_LOADS
)


def _build_scorecard_sql(table_queries):
    """Build the daily scorecard SQL from six queries, one per table in ``TABLES_AFTER_LOADS`` order."""
    projections = [
        "1 AS call, on_time_status",
        "busid",
        "boardings",
        "riders by_hand",
        "operator_name",
        "riders by_ferry",
    ]
    subqueries = (
        f"SELECT {date_column}::DATE AS service_date, {columns} FROM ({query})"
        for (_, date_column, _), columns, query in zip(
            TABLES_AFTER_LOADS, projections, table_queries
        )
    )
    return f"""
        SELECT service_date, count(call) AS scheduled,
            count(*) FILTER (lower(trim(on_time_status, ' ')) = 'on time') AS on_time,
            count(DISTINCT busid) AS buses, count(DISTINCT operator_name) AS drivers,
            sum(greatest(boardings, 0))::BIGINT AS boardings, sum(greatest(by_hand, 0))::BIGINT AS hand_counted,
            sum(greatest(by_ferry, 0))::BIGINT AS ferry_riders
        FROM ({" UNION ALL BY NAME ".join(subqueries)}) GROUP BY ALL"""


ALL_DELIVERY_STATEMENTS = {
    "ingest_grid_folder_once": f"""
        SELECT delivery_id, file_path, sha256,
            if(alone = 'loaded' AND delivery_id > min(delivery_id) OVER (PARTITION BY file_path, sha256),
                'skipped', alone) AS outcome,
            if(outcome = 'skipped', 0, own_keys) AS keys_written
        FROM (
            SELECT *, CASE
                WHEN own_path NOT IN (SELECT file_path FROM grid_statuses) THEN 'unreadable'
                WHEN own_path IN (SELECT file_path FROM grid_statuses WHERE status = 'failed') THEN 'failed'
                ELSE 'loaded' END AS alone,
                (SELECT count(DISTINCT (service_date, route, block_number)) FROM ({LOADED_RECORDS_SQL}) r
                WHERE r.file_path = own_path) AS own_keys
            FROM taken WHERE file_path LIKE 'grids/%')""",
    "stream_ferry_folder": """
        SELECT * FROM (
            SELECT route_id, service_date, try_cast(riders AS INT) AS riders, delivery_id
            FROM ferry_file_totals t JOIN taken ON t.file_path = own_path WHERE try_cast(riders AS INT) IS NOT NULL
            UNION ALL SELECT *, NULL FROM stored_ferry_riders)
        QUALIFY row_number() OVER (PARTITION BY route_id, service_date ORDER BY delivery_id DESC NULLS LAST) = 1""",
}

STATEMENTS = LATEST_DELIVERY_STATEMENTS | ALL_DELIVERY_STATEMENTS


@cache
def decoded_deliveries(data_dir):
    files = read_records(data_dir, DELIVERIES)
    cells = [
        (file["delivery_id"], *cell)
        for file in files
        for cell in read_workbook(file["file_bytes"])
    ]
    return create_arrow_table(DECODED_CELLS_SCHEMA, cells)


def expected_result(connection, data_dir, query_name):
    connection.register("decoded", decoded_deliveries(data_dir))
    connection.execute(
        f"CREATE TABLE taken AS {UNIQUE_PATHS_SQL}; DROP VIEW workbook_cells"
    )
    connection.execute(
        f"CREATE TABLE workbook_cells AS {ALL_CELLS_SQL if query_name in ALL_DELIVERY_STATEMENTS else LATEST_CELLS_SQL}"
    )
    return connection.sql(with_views(STATEMENTS[query_name]))
