"""Column names, allowed values and formats shared by the lake's producers and consumers."""

# Date, dimension and id columns. A dataset is dated, grouped and counted by whichever are present.
EVENT_TIME = "event_ts"
EVENT_TIME_ALIAS = "timestamp"
YEAR = "year"
DIMENSIONS = ("source", "name", "fall")
ID_COLUMNS = ("event_id", "id")

# Columns added by the pipeline.
DATE = "dt"
CORRUPT_RECORD = "_corrupt_record"
INGEST_ID = "_ingest_id"
LOAD_ID = "_load_id"
RAW_FILE = "_raw_file"
RESCUED = "_rescued"

# Keys that jobs look up by exact name. Variant spellings never match.
EVENT_KEYS = (
    "message",
    "raw_blob",
    "payload",
    "region",
    "sku",
    "amount",
    "tags",
    "nested",
    "note",
)
KNOWN_KEYS = (
    EVENT_TIME,
    EVENT_TIME_ALIAS,
    YEAR,
    *DIMENSIONS,
    *ID_COLUMNS,
    DATE,
    *EVENT_KEYS,
)

# Allowed values for a valid event.
SOURCES = ("api", "mobile", "batch", "partner_feed", "syslog_bridge")
MESSAGES = (
    "heartbeat",
    "order_created",
    "payment_failed",
    "inventory_sync",
    "rate_limit_near",
    "unknown_payload_shape",
)
REGIONS = ("us-east-1", "eu-west-1", "ap-south-1")
TAGS = ("trial", "vip", "repeat", "new")
NOTES = ("a", "b")
MAX_TAGS = 3
SKU_RANGE = (1000, 9999)
AMOUNT_RANGE = (0.5, 500.0)
BLOB_NUMBER_RANGE = (0, 1_000_000)

# Formats of ids and free text.
EVENT_ID_FORMAT = "evt-%08x"
EVENT_ID_PATTERN = "evt-[0-9a-f]{8}"
SKU_FORMAT = "SKU-%d"
SKU_PATTERN = "SKU-[1-9][0-9]{3}"
BLOB_FORMAT = "unparsed tail %d"
INGEST_ID_PREFIX = "nasa-"
INGEST_ID_FORMAT = "%s%05d"

# Rates at which simulated schema drift drops the region, adds a note and drops the message.
DROP_REGION_RATE = 0.08
ADD_NESTED_RATE = 0.05
DROP_MESSAGE_RATE = 0.03
