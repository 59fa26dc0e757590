"""Parse aircraft observations from raw air-traffic API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.payloads import parse_json_object, parse_json_records
from riskfusion.operators.cleaning import coerce_types
from riskfusion.schemas import FLIGHT_STATE
from riskfusion.sources import responses


def flatten_states(raw_responses: DataFrame) -> DataFrame:
    """Flatten each positional state array into a typed row, tagged with the requested date and region.

    ``on_ground`` is false unless the state explicitly reports ``true``.
    """
    states = F.posexplode(parse_json_records("body", "states", "array<string>")).alias(
        "state_no", "state"
    )
    field_exprs = (
        f"get(state, {position}) AS {name}"
        for position, name in enumerate(FLIGHT_STATE)
    )
    observations = (
        responses.filter_successful_responses(raw_responses)
        .select("request_id", "fecha", "region", states)
        .selectExpr("request_id", "state_no", "fecha", "region", *field_exprs)
    )
    return coerce_types(observations, FLIGHT_STATE).fillna({"on_ground": False})


def failed_requests(raw_responses: DataFrame) -> DataFrame:
    """Return requests that failed or whose body is not a JSON object. A response with no aircraft is valid."""
    return responses.failed(
        raw_responses, parse_json_object("body", "time string").isNotNull()
    )
