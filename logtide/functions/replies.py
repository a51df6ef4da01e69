"""Decoding of stored geolocation-service replies into typed columns.

Two services were asked about each client address:

* the operator service answers ``{"code":0,"data":{country, area, region,
  city, county, isp, ip}}``, ``region`` being the province;
* the location service answers ``{"status":0,"content":{"address_detail":
  {province, city}, "point": {x, y}}}`` with x the longitude and y the
  latitude, as text.

A failed or rejected lookup is stored as the sentinel text below, the way
the result tables have always marked an unknown place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker written for every text attribute of a failed lookup.
UNKNOWN = "XX"

# Leaves are read as STRING so that text is kept exactly; a non-string leaf
# keeps its JSON text. code is INT so that only the number 0 counts as success.
ISP_REPLY_SCHEMA = (
    "code INT, data STRUCT<country: STRING, area: STRING, region: STRING, "
    "city: STRING, county: STRING, isp: STRING, ip: STRING>"
)
ISP_FIELDS = ["country", "area", "province", "city", "county", "isp"]

# Standard JSON only: no single-quoted strings, no NaN or Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# status is STRING so that both the number 0 and the text '0' succeed.
LOCATION_REPLY_SCHEMA = (
    "status STRING, content STRUCT<address_detail: STRUCT<province: STRING, city: STRING>, "
    "point: STRUCT<x: STRING, y: STRING>>"
)


_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def is_json(body: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    from_json alone keeps the fields it could read from a document that fails
    later (an unquoted NaN, for example), and ignores what follows it. As the
    only element of an array, the value must reach to the end of the text.
    """
    alone = F.concat(F.lit("["), body, F.lit("]"))
    return F.try_parse_json(alone).isNotNull() & (F.json_array_length(alone) == 1)


def isp_reply_columns(http_status: Column, body: Column) -> list[Column]:
    """code, country, area, province, city, county, isp for one operator reply."""
    parsed = F.from_json(body, ISP_REPLY_SCHEMA, STRICT_JSON)
    data = parsed["data"]
    ok = F.coalesce(
        (http_status == 200) & (parsed["code"] == 0) & data.isNotNull() & is_json(body), F.lit(False)
    )
    source = {
        "country": data["country"], "area": data["area"], "province": data["region"],
        "city": data["city"], "county": data["county"], "isp": data["isp"],
    }
    cols = [F.when(ok, F.lit(0)).otherwise(F.lit(-1)).alias("code")]
    cols += [F.when(ok, source[name]).otherwise(F.lit(UNKNOWN)).alias(name) for name in ISP_FIELDS]
    return cols


def finite_number(text: Column) -> Column:
    """A decimal number read from text; NULL for empty, 'NaN', '-', infinities."""
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def location_reply_columns(http_status: Column, body: Column) -> list[Column]:
    """ok, province, city, lon, lat for one location reply."""
    parsed = F.from_json(body, LOCATION_REPLY_SCHEMA, STRICT_JSON)
    content = parsed["content"]
    ok = F.coalesce(
        (http_status == 200) & (parsed["status"] == "0") & is_json(body), F.lit(False)
    )
    return [
        ok.alias("ok"),
        F.when(ok, content["address_detail"]["province"]).otherwise(F.lit(UNKNOWN)).alias("province"),
        F.when(ok, content["address_detail"]["city"]).otherwise(F.lit(UNKNOWN)).alias("city"),
        F.when(ok, finite_number(content["point"]["x"])).alias("lon"),
        F.when(ok, finite_number(content["point"]["y"])).alias("lat"),
    ]
