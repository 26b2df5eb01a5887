"""Explicit schemas for every table that is read or written. Schema inference is never used.

Timestamps are ``timestamp_ntz`` in UTC, and coordinates are in degrees.
"""

# A polygon is an array of rings, exterior ring first. ``x`` is longitude.
POLYGON = "array<array<struct<x:double,y:double>>>"
SHAPE = f"array<{POLYGON}>"

# Vessel event types. A gap is a period with no transponder signal.
EVENT_TYPES = ("fishing", "encounter", "loitering", "port_visit", "gap")

# Inputs

REGIONS = """
    region string, name string, description string, bbox array<double>, start_date date, end_date date,
    site_ids array<string>, event_types array<string>, edge_buffer_km double, resolution int"""

POSITION = "struct<lat:double,lon:double>"
VESSEL = "struct<id:string,name:string,flag:string,type:string>"

RAW_EVENTS = f"""
    id string, type string, start_time string, end_time string, position {POSITION}, vessel {VESSEL},
    met_vessel_id string, event_type string, region string, landed_at timestamp_ntz"""

RAW_EFFORT = """
    region string, vessel_id string, report_month string, lat double, lon double, flag string,
    gear_type string, hours double"""

RAW_AREAS = f"region string, site_id bigint, name string, iucn_cat string, geom {SHAPE}"

LANDED_FILES = "path string, landed_at timestamp_ntz, body string"

SITE_FEATURES = (
    "feature_id bigint, site_id bigint, name string, iucn_cat string, geojson string"
)

WORLD_SITES = f"{SITE_FEATURES}, source_file string"

SITE_LAYER = f"region string, feature_id bigint, site_id bigint, name string, iucn_cat string, geom {SHAPE}"

DAILY_EFFORT = "vessel_id string, fished_on date, lat double, lon double, hours double"

VESSEL_REGISTRY = """
    vessel_id string, transponder string, ship_name string, flag string, gear_type string, length_m double,
    valid_from timestamp_ntz, valid_to timestamp_ntz"""

# Extracts

EVENT_EXTRACT = """
    region string, event_type string, event_id string, source_type string, start_ts timestamp_ntz,
    end_ts timestamp_ntz, lat double, lon double, vessel_id string, vessel_name string, vessel_flag string,
    vessel_type string, met_vessel_id string, landed_at timestamp_ntz"""

EFFORT_EXTRACT = """
    region string, vessel_id string, window_start date, window_end date, cell_x int, cell_y int,
    hours double, reports bigint"""

# Marts

CURRENT_EVENTS = """
    region string, event_id string, event_type string, start_ts timestamp_ntz, end_ts timestamp_ntz,
    lat double, lon double, vessel_id string, vessel_flag string, met_vessel_id string,
    landed_at timestamp_ntz, last_merge string"""

BUFFERED_AREAS = f"""
    region string, mpa_id string, mpa_name string, polygon_id bigint, copies bigint, radius double, rings {POLYGON}"""

# The spatial index of the buffered areas. See tidemark.operators.grid for the layout.

AREA_CELLS = """
    region string, cell_x int, cell_y int, leaf struct<west:double,south:double,size:double>, entries array<struct<
        label:string, odd:boolean, flips:array<double>, outline:array<struct<x1:double,y1:double,x2:double,y2:double>>,
        in_reach:boolean, radius:double, fringe:array<struct<x:double,y:double,ux:double,uy:double,half:double>>>>"""

AREA_STRIPS = "region string, strip int, cell_y int, runs array<struct<label:string,after_x:int,next_x:int>>"

CLASSIFIED_EVENTS = """
    region string, event_id string, event_type string, start_ts timestamp_ntz, end_ts timestamp_ntz,
    lat double, lon double, vessel_id string, vessel_flag string, mpa_id string, mpa_name string,
    proximity_zone string"""

VESSEL_MART = """
    region string, vessel_id string, total_fishing_hours double, events_inside bigint, events_edge bigint,
    events_outside bigint, gap_event_count bigint, encounter_count_inside bigint,
    loitering_count_inside bigint"""

VESSEL_FEATURES = f"{VESSEL_MART}, dark_then_reappear_count bigint"

# Results

VESSEL_FLAGS = (
    "region string, vessel_id string, flags array<string>, reasons array<string>"
)

VESSEL_RESULTS = """
    region string, vessel_id string, anomaly_score double, score double, flags array<string>,
    reasons array<string>, last_seen timestamp_ntz"""

AREA_SCORES = """
    region string, mpa_id string, event_count bigint, vessel_count bigint, rule_floor double, score double"""

ALERTS = """
    region string, vessel_id string, event_id string, mpa_id string, lon double, lat double, ts timestamp_ntz,
    reasons array<string>"""

HOTSPOTS = "region string, cell_id string, intensity bigint"

HOTSPOT_CLUSTERS = (
    f"{HOTSPOTS}, cluster_id string, cluster_cells bigint, cluster_intensity bigint"
)

# Map layers

HOTSPOT_TILES = """
    region string, z int, x int, y int, cell_id string, intensity bigint, tile_cells bigint,
    ring array<array<double>>"""

AREA_TILES = f"""
    region string, z int, feature_id bigint, site_id bigint, name string, geom {SHAPE},
    polygon_count int, vertex_count int, min_x int, max_x int, min_y int, max_y int"""

CLIPPED_TILES = """
    region string, z int, x int, y int, feature_id bigint, site_id bigint, name string, max_zoom int,
    geom array<array<array<struct<x:int,y:int>>>>, polygon_count int, vertex_count int"""

HOTSPOT_COLLECTIONS = """
    region string, type string, features array<struct<
        type:string, id:string, properties:struct<region:string,intensity:bigint>,
        geometry:struct<type:string,coordinates:array<array<array<double>>>>>>"""

AREA_COLLECTIONS = """
    region string, type string, features array<struct<
        type:string, id:bigint, properties:struct<SITE_ID:bigint,NAME:string,IUCN_CAT:string>,
        geometry:struct<type:string,coordinates:array<array<array<array<double>>>>>>>"""

# Models. The arrays hold the nodes of all trees.

FORESTS = """
    region string, seed int, split_feature array<tinyint>, threshold array<double>, path_length array<double>"""

SAVED_FORESTS = f"{FORESTS}, lowest double, highest double"

FITTED_VESSELS = "region string, vessel_id string"

# Logs. Here ``reasons`` is a JSON-encoded array.

ANOMALY_LOG = """
    id bigint, region string, vessel_id string, lon double, lat double, ts timestamp_ntz, reasons string"""

MESSAGES = (
    "seq bigint, channel string, kind string, payload string, received_at timestamp_ntz"
)

RUN_LOG = """
    region string, rows_processed bigint, anomalies_count bigint, duration_seconds double, failed boolean,
    ts timestamp_ntz"""

RUN_HISTORY = f"{RUN_LOG}, run_id string"

UNREADABLE_FILES = "region string, path string, landed_at timestamp_ntz"

UNREADABLE_LINES = f"{UNREADABLE_FILES}, event_type string, bad_line string"

INVALID_COLLECTIONS = "region string, path string, problem string"

AREAS_WITH_INVALID_SITE_ID = (
    "region string, feature_id bigint, name string, bad_site_id string"
)
