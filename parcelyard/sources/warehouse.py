"""Schemas and readers for the raw warehouse tables.

A warehouse is either a directory with one Parquet file or directory per table, named ``<name>.parquet``, or
``catalog:<database>`` for tables in the session catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CATALOG_PREFIX = "catalog:"

SCHEMAS = {
    "parcels": """
        stt_id bigint, stt_no string, source string, stt_booked_at timestamp_ntz, stt_updated_at timestamp_ntz,
        stt_pod_date timestamp_ntz, last_status string, client_code string, client_name string, origin string,
        destination string, fwd_area_origin string, fwd_area_dest string, product string, commodity string, pcs int,
        stt_total_amount decimal(18,2), chargeable_weight double, quoted_days int, created_name string,
        shipment_id string, booked_by_type string, booked_by string, pos_code string, pos_name string,
        sender_name string, sender_phone string, consignee_name string, consignee_phone string,
        loaded_at timestamp_ntz
    """,
    "piece_scans": """
        history_id bigint, stt_piece_id bigint, stt_id bigint, stt_piece_no string, history_actor_id string,
        history_created_by string, history_reff_id string, stt_piece_length string, stt_piece_width string,
        stt_piece_height string, stt_piece_gross_weight string, stt_piece_volume_weight string,
        stt_piece_last_status_id string, history_status string, history_location string, history_meta string,
        history_actor_name string, history_actor_role string, history_remarks string, history_receiver_name string,
        history_reason string, history_attachment string, history_created_name string, history_created_at string,
        history_action_created_at string, process_created string, process_finished string, user_process string,
        validation string, loaded_at timestamp_ntz
    """,
    "payment_ledger": """
        pg_trx_id bigint, pg_trx_stt_no string, pg_trx_type string, pg_trx_amount decimal(18,2),
        pg_trx_activity string, pg_trx_created_at timestamp_ntz, loaded_at timestamp_ntz
    """,
    "shipments": """
        shipment_id string, shipment_type string, customer_id bigint, customer_role string, quantity int,
        is_deleted boolean, is_finished boolean, channel string, status_id string, created_at timestamp_ntz,
        booking_ids array<string>,
        packages array<struct<package_id: string, shipment_package_id: string, created_at: timestamp_ntz>>,
        history array<struct<status_id: string, created_at: timestamp_ntz>>
    """,
    "pickup_tasks": """
        task_id bigint, shipment_id string, task_type string, courier_id bigint, created_at timestamp_ntz,
        finished_at timestamp_ntz, finished_by bigint
    """,
    "validation_queue": """
        ticket_id bigint, stt_no string, stage string, flag int, mitra_phone string, sender_phone string,
        recipient_phone string, opened_at timestamp_ntz, closed_at timestamp_ntz
    """,
    "tracking_responses": "request_id bigint, sttno string, fetched_at timestamp_ntz, http_status int, body string",
    "report_lines": "file_path string, line_no bigint, feed string, landed_at timestamp_ntz, line string",
    "qa_samples": """
        question_id bigint, question string, sub_questions array<struct<text: string, entities: array<string>>>,
        base_vec array<float>, challenger_vec array<float>,
        contexts array<struct<
            title: string, text: string, is_gold: boolean, base_vec: array<float>, challenger_vec: array<float>
        >>
    """,
    "districts": "district_id bigint, name string, city_code string, sla_origin int, sla_destination int",
    "lanes": """
        lane_id bigint, estimate_sla_origin string, estimate_sla_destination string, estimate_sla_type string,
        estimate_sla_product string, estimate_sla string
    """,
    "sheet_rows": "sheet string, row_no bigint, cells array<string>",
}


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/{name}.parquet"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    if warehouse.startswith(CATALOG_PREFIX):
        return spark.table(f"{warehouse.removeprefix(CATALOG_PREFIX)}.{name}").to(
            StructType.fromDDL(SCHEMAS[name])
        )
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(warehouse, name))


def read_feeds(spark: SparkSession, warehouse: str, *feeds: str) -> DataFrame:
    """Read the archived records (``file_path``, ``line_no``, ``line``) of all files in the given feeds."""
    lines_df = read_table(spark, warehouse, "report_lines")
    return lines_df.filter(lines_df.feed.isin(*feeds)).select(
        "file_path", "line_no", "line"
    )


def deduplicate_parcels(parcels_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per parcel with ``stt_id`` and ``columns``. Duplicates across loads are always exact copies.

    The result is partitioned by ``stt_id``, so a downstream join to per-parcel aggregates reuses the partitioning.
    """
    return parcels_df.select("stt_id", *columns).dropDuplicates(["stt_id"])
