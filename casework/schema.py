"""Column lists, schemas and domain constants of service-request data.

A service request is identified by ``unique_key``. The feed sends 33 text
fields per request (plus an optional nested ``location`` record); landing adds
``fetched_at``. Curation types four dates and two coordinates and splits the
cleaned rows into three vertical slices that share one key set.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "unique_key"

# The 33 text fields the feed sends, in landing order.
RAW_FIELDS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name",
    "complaint_type", "descriptor", "location_type", "incident_zip",
    "incident_address", "street_name", "address_type", "city", "status",
    "due_date", "resolution_description", "resolution_action_updated_date",
    "community_board", "bbl", "borough", "open_data_channel_type",
    "park_facility_name", "park_borough", "vehicle_type",
    "taxi_company_borough", "taxi_pick_up_location", "bridge_highway_name",
    "bridge_highway_direction", "road_ramp", "bridge_highway_segment",
    "latitude", "longitude", "facility_type",
]

DATE_FIELDS = ["created_date", "closed_date", "resolution_action_updated_date", "due_date"]
COORD_FIELDS = ["latitude", "longitude"]

# Text columns whose NULL is replaced by the 'N/A' sentinel during cleaning.
FILL_FIELDS = [
    "descriptor", "resolution_description", "location_type", "facility_type",
    "vehicle_type", "taxi_company_borough", "taxi_pick_up_location",
    "bridge_highway_direction", "bridge_highway_name", "bridge_highway_segment",
    "road_ramp", "address_type", "street_name", "city", "incident_address",
    "incident_zip", "bbl",
]
MISSING_TEXT = "N/A"
MISSING_BOROUGH = "Unspecified"

LOCATION_STRUCT = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("human_address", T.StringType()),
])

# One feed record as decoded from JSON: the 33 text fields plus the nested record.
RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
    + [T.StructField("location", LOCATION_STRUCT)]
)

# Landed raw rows.
RAW_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampType())])

# Cleaned wide rows: raw field order, dates typed as timestamps, coordinates as doubles.
CLEAN_SCHEMA = T.StructType([
    T.StructField(
        c,
        T.TimestampType() if c in DATE_FIELDS else T.DoubleType() if c in COORD_FIELDS else T.StringType(),
    )
    for c in RAW_FIELDS
])

CASE_DETAILS_COLUMNS = [
    "unique_key", "created_date", "status", "closed_date",
    "resolution_action_updated_date", "due_date", "resolution_description",
    "open_data_channel_type",
]
LOCATION_COLUMNS = [
    "unique_key", "location_type", "address_type", "borough", "community_board",
    "street_name", "city", "incident_address", "incident_zip", "bbl",
    "latitude", "longitude",
]
COMPLAINT_COLUMNS = [
    "unique_key", "agency", "agency_name", "complaint_type", "descriptor",
    "location_type", "facility_type", "vehicle_type", "taxi_company_borough",
    "taxi_pick_up_location", "bridge_highway_direction", "bridge_highway_name",
    "bridge_highway_segment", "road_ramp", "park_facility_name", "park_borough",
]

# Names of the curated tables as stored (table name -> column list).
CURATED_TABLES = {
    "case_details": CASE_DETAILS_COLUMNS,
    "case_location": LOCATION_COLUMNS,
    "case_complaint": COMPLAINT_COLUMNS,
}

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.LongType()),
    T.StructField("row_cap", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Agency codes accepted by the agency check (the official list).
ALLOWED_AGENCIES = [
    "DCWP", "DEP", "DHS", "DOB", "DOE", "DOHMH", "DOS", "DOT", "DPR", "DSNY",
    "EDC", "HPD", "NYPD", "OTI", "TLC",
]

# City bounding box in degrees, edges inclusive: (lat_min, lat_max, lon_min, lon_max).
CITY_BOUNDS = (40.4774, 40.9176, -74.2591, -73.7002)

# Valid city ZIP codes, inclusive.
ZIP_RANGE = (10001, 11699)

# Categorical columns whose value sets the domain check lists.
DOMAIN_FIELDS = ["address_type", "location_type", "status", "vehicle_type"]

# Statuses that the unresolved-share analysis does not count as unresolved.
SETTLED_STATUSES = ["Closed", "Open", "Started"]
