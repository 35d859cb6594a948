"""Column names and Spark types of the raw tables and the stages built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# (Year, Quarter, ItinID) identifies an itinerary; ItinID alone repeats across periods.
TICKET_KEY = ["Year", "Quarter", "ItinID"]
# The same key for large joins: their sorts compare the first column first, and ItinID alone tells most itineraries apart.
MATCH_KEY = ["ItinID", "Year", "Quarter"]

TICKET_COLUMNS = [
    ("ItinID", T.LongType()), ("Year", T.IntegerType()), ("Quarter", T.IntegerType()),
    ("Origin", T.StringType()), ("OriginState", T.StringType()), ("Coupons", T.IntegerType()),
    ("RoundTrip", T.IntegerType()), ("OnLine", T.IntegerType()), ("DollarCred", T.IntegerType()),
    ("FarePerMile", T.DoubleType()), ("RPCarrier", T.StringType()), ("Passengers", T.DoubleType()),
    ("ItinFare", T.DoubleType()), ("BulkFare", T.IntegerType()), ("Distance", T.DoubleType()),
    ("DistanceGroup", T.IntegerType()), ("MilesFlown", T.DoubleType()),
    ("ItinGeoType", T.IntegerType()),
]

COUPON_COLUMNS = [
    ("ItinID", T.LongType()), ("MktID", T.LongType()), ("SeqNum", T.IntegerType()),
    ("Coupons", T.IntegerType()), ("Year", T.IntegerType()), ("Quarter", T.IntegerType()),
    ("Origin", T.StringType()), ("OriginState", T.StringType()), ("Dest", T.StringType()),
    ("DestState", T.StringType()), ("Break", T.StringType()), ("TkCarrier", T.StringType()),
    ("OpCarrier", T.StringType()), ("RPCarrier", T.StringType()), ("Passengers", T.DoubleType()),
    ("FareClass", T.StringType()), ("Distance", T.DoubleType()),
    ("DistanceGroup", T.IntegerType()), ("CouponGeoType", T.IntegerType()),
    ("ItinGeoType", T.IntegerType()),
]


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


TICKET_SCHEMA = struct_of(TICKET_COLUMNS)
COUPON_SCHEMA = struct_of(COUPON_COLUMNS)

# Columns of the prepared ticket stage, in order.
PREPARED_TICKET_COLUMNS = [
    "Year", "Quarter", "ItinID", "Coupons", "RoundTrip", "OnLine", "FarePerMile", "RPCarrier",
    "ItinFare", "Distance", "Origin", "OriginState", "Dest", "DestState", "OD_ndir",
    "Origin_ndir", "Dest_ndir", "State_ndir", "OriginState_ndir", "DestState_ndir",
    "TkOpDistPropMatch", "FareClass_Coach_Only", "FareClass_First_Only",
    "FareClass_Business_Only", "FareClass_Unknown_Only", "FareClass_Mixed",
]

# Columns of the prepared coupon stage, in order.
PREPARED_COUPON_COLUMNS = [
    "Year", "Quarter", "ItinID", "MktID", "SeqNum", "Coupons", "Origin", "Dest", "Break",
    "TkCarrier", "OpCarrier", "RPCarrier", "FareClass", "Distance", "OriginState", "DestState",
    "flt_dir", "flt_ndir", "TkOpDistMatch",
]

CABIN_FLAGS = [
    "FareClass_Coach_Only", "FareClass_First_Only", "FareClass_Business_Only",
    "FareClass_Unknown_Only", "FareClass_Mixed",
]

# Numeric market features, in the order the model reads them; carrier
# indicator columns follow them.
MARKET_MEASURES = [
    "prop_Coach", "prop_First", "prop_Business", "prop_Unknown", "prop_Mixed",
    "share_TopRPCarrier", "prop_nonstop", "prop_onestop", "prop_multistop", "FarePerMile",
    "Distance", "RoundTrip", "OnLine", "TkOpDistPropMatch",
]

MARKET_FEATURE_COLUMNS = ["OD_ndir"] + MARKET_MEASURES + ["TopCarrier"]

INDICATOR_PREFIX = "TopCarrier_MktShare_"
