"""Explicit schemas for the input tables, so jobs avoid a schema inference scan."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
VARIANT = VariantType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


# Fields logged by a sensor. Each event populates only the fields for its event type.
EVENT_SCHEMA = columns(
    eventid=STRING,
    timestamp=STRING,
    src_ip=STRING,
    session=STRING,
    username=STRING,
    password=STRING,
    input=STRING,
    message=STRING,
    dst_port=INT,
    dst_ip=STRING,
    version=STRING,
    hassh=STRING,
    ja4=STRING,
    ja4h=STRING,
)
LOGGED_FIELDS = tuple(EVENT_SCHEMA.names)

# Rows that match on all of these columns are duplicates of the same event.
EVENT_DEDUP_KEY = (*LOGGED_FIELDS, "sensor")

# IP geolocation fields, from the lookup service or an IP range database.
LOCATION_SCHEMA = columns(
    country=STRING, country_code=STRING, lat=DOUBLE, lon=DOUBLE, isp=STRING, asn=STRING
)
LOCATION_FIELDS = tuple(LOCATION_SCHEMA.names)

INPUT_SCHEMAS = {
    "ssh_events": concat_schemas(EVENT_SCHEMA, columns(sensor=STRING, ship_date=DATE)),
    "log_lines": columns(
        sensor=STRING, shipped_at=TIMESTAMP, line_no=LONG, line=STRING
    ),
    "geo_lookups": concat_schemas(
        columns(
            lookup_id=LONG,
            fetched_at=TIMESTAMP,
            ip=STRING,
            status=STRING,
            message=STRING,
        ),
        LOCATION_SCHEMA,
    ),
    "geo_batches": columns(request_id=LONG, fetched_at=TIMESTAMP, body=STRING),
    "geo_ranges": concat_schemas(
        columns(range_id=LONG, ip_start=LONG, ip_end=LONG), LOCATION_SCHEMA
    ),
    "session_labels": columns(session=STRING, family=STRING),
    "technique_rules": columns(
        rule_id=LONG, technique=STRING, phase=STRING, pattern=STRING
    ),
    "country_offsets": columns(country=STRING, utc_offset=DOUBLE),
    "wordlists": columns(wordlist=STRING, username=STRING, password=STRING),
}
