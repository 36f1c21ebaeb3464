"""The event model: enums, stored table shapes and the canonical event struct."""

from __future__ import annotations

from pyspark.sql import types as T

SCHEMA_VERSION = "1.0.0"

# Enumerations of the canonical event model, in their documented order.
EVENT_KINDS = ["alert", "state", "event"]
EVENT_ACTIONS = ["exposure_opened", "exposure_observed", "exposure_resolved", "exposure_suppressed"]
EXPOSURE_STATUSES = ["open", "observed", "resolved", "suppressed"]
TRANSPORTS = ["tcp", "udp", "icmp", "other"]
NETWORK_DIRECTIONS = ["internal", "inbound", "outbound", "unknown"]
SERVICE_AUTH = ["unknown", "required", "not_required"]
BIND_SCOPES = ["loopback_only", "local_subnet", "any", "unknown"]
RESOURCE_TYPES = ["http_path", "smb_share", "nfs_export", "repo", "api_endpoint", "mdns_service", "domain"]
DATA_CLASSES = ["source_code", "secrets", "pii", "credentials", "internal_only", "unknown"]
EVIDENCE_RESULTS = ["success", "fail", "timeout", "blocked"]

# Exposure classes with their base severity.
CLASS_BASE_SEVERITY = {
    "db_exposed": 90,
    "container_api_exposed": 85,
    "remote_admin_exposed": 70,
    "fileshare_exposed": 65,
    "debug_port_exposed": 60,
    "vcs_protocol_exposed": 55,
    "http_content_leak": 50,
    "egress_tunnel_indicator": 45,
    "service_advertised_mdns": 40,
    "unknown_service_exposed": 30,
}
EXPOSURE_CLASSES = list(CLASS_BASE_SEVERITY)

# Classes that may have no destination port even over tcp or udp.
PORTLESS_CLASSES = ["service_advertised_mdns", "egress_tunnel_indicator"]

LIVE_STATUSES = ["open", "observed"]
CLOSED_STATUSES = ["resolved", "suppressed"]

MAX_FILE_BYTES = 10 * 1024 * 1024
MAX_XML_DEPTH = 50

# Free-text limits applied before storage (characters), and the HTTP body
# members that are never stored.
REASON_LIMIT = 1000
TITLE_LIMIT = 500
NOTES_LIMIT = 2000
HTTP_BODY_FIELDS = ["body", "response_body"]


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType(), True)


CORRELATION = T.StructType([_s("scan_run_id"), _s("scan_policy_id"), _s("dedupe_key")])
EVENT = T.StructType([
    _s("id"), _s("kind"),
    T.StructField("category", T.ArrayType(T.StringType()), True),
    T.StructField("type", T.ArrayType(T.StringType()), True),
    _s("action"),
    T.StructField("severity", T.IntegerType(), True),
    T.StructField("created", T.TimestampType(), True),
    T.StructField("ingested", T.TimestampType(), True),
    _s("reason"),
    T.StructField("risk_score", T.DoubleType(), True),
    T.StructField("correlation", CORRELATION, True),
])
OFFICE = T.StructType([_s("id"), _s("name"), _s("region"), _s("timezone"), _s("network_zone"),
                       _s("ssid"), _s("vlan"), _s("subnet")])
SCANNER = T.StructType([_s("id"), _s("type"), _s("version"), _s("ip"), _s("hostname")])
ASSET = T.StructType([_s("id"), _s("hostname"), T.StructField("ip", T.ArrayType(T.StringType()), True),
                      _s("mac"), _s("os"), _s("device_type"),
                      T.StructField("managed", T.BooleanType(), True)])
OWNER = T.StructType([_s("user_id"), _s("email"), _s("team")])
TARGET = T.StructType([T.StructField("asset", ASSET, True), T.StructField("owner", OWNER, True)])
VECTOR = T.StructType([
    _s("transport"), _s("protocol"),
    T.StructField("src", T.StructType([_s("ip")]), True),
    T.StructField("dst", T.StructType([_s("ip"), T.StructField("port", T.IntegerType(), True)]), True),
    _s("network_direction"), _s("community_id"),
])
SERVICE = T.StructType([_s("name"), _s("product"), _s("version"),
                        T.StructField("tls", T.BooleanType(), True), _s("auth"), _s("bind_scope")])
RESOURCE = T.StructType([_s("type"), _s("identifier"), _s("evidence_hash")])
EXPOSURE = T.StructType([
    _s("id"), _s("class"), _s("status"),
    T.StructField("vector", VECTOR, True),
    T.StructField("service", SERVICE, True),
    T.StructField("resource", RESOURCE, True),
    T.StructField("data_class", T.ArrayType(T.StringType()), True),
    T.StructField("confidence", T.DoubleType(), True),
    T.StructField("first_seen", T.TimestampType(), True),
    T.StructField("last_seen", T.TimestampType(), True),
])
HTTP = T.StructType([T.StructField("status_code", T.IntegerType(), True), _s("title"), _s("server_header")])
EVIDENCE = T.StructType([_s("probe"), _s("target"), _s("result"), T.StructField("http", HTTP, True),
                         _s("raw_hash")])
DISPOSITION = T.StructType([_s("ticket"), _s("owner"), _s("sla"), _s("notes")])

CANONICAL_EVENT = T.StructType([
    _s("schema_version"),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("event", EVENT, True),
    T.StructField("office", OFFICE, True),
    T.StructField("scanner", SCANNER, True),
    T.StructField("target", TARGET, True),
    T.StructField("exposure", EXPOSURE, True),
    T.StructField("evidence", T.ArrayType(EVIDENCE), True),
    T.StructField("disposition", DISPOSITION, True),
])

EXPOSURE_EVENTS = T.StructType([
    _s("event_id"), T.StructField("timestamp", T.TimestampType(), True),
    _s("office_id"), _s("asset_id"), _s("exposure_id"), _s("exposure_class"), _s("exposure_status"),
    _s("event_action"), _s("event_kind"),
    T.StructField("severity", T.IntegerType(), True),
    T.StructField("risk_score", T.DoubleType(), True),
    T.StructField("confidence", T.DoubleType(), True),
    _s("dst_ip"), T.StructField("dst_port", T.IntegerType(), True), _s("protocol"), _s("transport"),
    _s("network_direction"), _s("service_json"), _s("resource_json"), _s("scanner_id"), _s("scanner_type"),
    _s("scan_run_id"), _s("dedupe_key"), _s("raw_payload_json"),
    T.StructField("created_at", T.TimestampType(), True),
    _s("asset_hostname"), _s("asset_ip"), _s("asset_os"),
    T.StructField("asset_managed", T.BooleanType(), True),
    T.StructField("arrival_seq", T.LongType(), True),
])

EXPOSURES_CURRENT = T.StructType([
    _s("id"), _s("office_id"), _s("exposure_id"), _s("exposure_class"), _s("status"),
    _s("dst_ip"), T.StructField("dst_port", T.IntegerType(), True), _s("protocol"), _s("transport"),
    _s("network_direction"),
    T.StructField("severity", T.IntegerType(), True),
    T.StructField("risk_score", T.DoubleType(), True),
    T.StructField("confidence", T.DoubleType(), True),
    T.StructField("first_seen", T.TimestampType(), True),
    T.StructField("last_seen", T.TimestampType(), True),
    _s("asset_id"), _s("asset_hostname"), _s("asset_ip"), _s("asset_mac"), _s("asset_os"),
    T.StructField("asset_managed", T.BooleanType(), True),
    _s("service_name"), _s("service_product"), _s("service_version"),
    T.StructField("service_tls", T.BooleanType(), True),
    _s("service_auth"), _s("service_bind_scope"), _s("service_json"), _s("resource_json"),
    _s("event_action"), _s("event_kind"), _s("scanner_id"), _s("scanner_type"),
    _s("office_name"), _s("office_region"), _s("office_network_zone"), _s("data_class_json"),
    _s("disposition_ticket"), _s("disposition_owner"), _s("disposition_sla"),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

QUARANTINED_FILES = T.StructType([
    _s("id"), _s("filename"), T.StructField("file_size", T.LongType(), True), _s("file_hash"),
    _s("error_type"), _s("error_message"), _s("error_details_json"), _s("scanner_type"), _s("office_id"),
    T.StructField("quarantined_at", T.TimestampType(), True),
])

SCAN_FILES = T.StructType([
    T.StructField("file_id", T.LongType(), True), _s("path"), _s("office_id"), _s("scanner_id"),
    _s("scanner_type"), T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True), T.StructField("content", T.BinaryType(), True),
])

EVENT_FEED = T.StructType([
    T.StructField("feed_seq", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    _s("source"), _s("payload"),
])

TABLE_SCHEMAS = {
    "exposure_events": EXPOSURE_EVENTS,
    "exposures_current": EXPOSURES_CURRENT,
    "quarantined_files": QUARANTINED_FILES,
    "scan_files": SCAN_FILES,
    "event_feed": EVENT_FEED,
}
