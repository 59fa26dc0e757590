"""Parse vessel positions and identities from logged tracking feed messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.payloads import with_pushdown_barrier, parse_json_object
from riskfusion.functions.text import strip
from riskfusion.operators.cleaning import replace_nan_with_null

POSITION_TYPE = "PositionReport"
IDENTITY_TYPE = "ShipStaticData"

_PAYLOAD_SCHEMA = f"""
    MessageType string,
    Metadata struct<MMSI bigint, ShipName string, Latitude double, Longitude double>,
    Message struct<
        {POSITION_TYPE} struct<Sog double, Cog double, NavigationalStatus int>,
        {IDENTITY_TYPE} struct<Name string, Type int, Destination string>>
"""


def decode_vessels(messages: DataFrame) -> DataFrame:
    """Flatten position and identity messages from a batch or streaming DataFrame.

    A value of the wrong type becomes null without affecting other fields. Redelivered messages are not deduplicated.
    """
    parsed = messages.withColumn(
        "parts", with_pushdown_barrier(parse_json_object("payload", _PAYLOAD_SCHEMA))
    ).select("*", "parts.*")
    message_type = F.col("MessageType")
    metadata = F.col("Metadata")
    is_position = message_type == POSITION_TYPE
    is_identity = message_type == IDENTITY_TYPE
    position = F.when(is_position, F.col(f"Message.{POSITION_TYPE}"))
    identity = F.when(is_identity, F.col(f"Message.{IDENTITY_TYPE}"))
    fields = {
        "mmsi": metadata["MMSI"],
        "ship_name": _name(
            F.when(is_position, metadata["ShipName"]).otherwise(identity["Name"])
        ),
        "latitude": metadata["Latitude"],
        "longitude": metadata["Longitude"],
        "sog": position["Sog"],
        "cog": position["Cog"],
        "nav_status": position["NavigationalStatus"],
        "msg_type": message_type,
        "ship_type": identity["Type"],
        "destination": F.when(is_identity, _name(identity["Destination"])),
    }
    flattened = (
        parsed.filter(is_position | is_identity)
        .withColumns(fields)
        .select("message_id", "received_at", *fields)
    )
    return replace_nan_with_null(flattened)


def _name(text: Column) -> Column:
    return F.coalesce(strip(text), F.lit(""))
