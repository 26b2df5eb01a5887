"""Builders for small test inputs. All vessels, locations and ids are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.operators.features import FEATURES
from tidemark.regions import RegionCatalog

# Deliberately malformed payloads: a complete JSON array followed by text that resembles the rest of an object.
BODIES_WITH_TRAILING_CONTENT = [
    '[{"id":"a"}],"next":2',
    '[{"id":"b"}],"complete":true} junk [',
    '[{"id":"c"}],"value":[]',
    '[{"id":"d"}]}}',
    '[{"id":"e"}]},"entries":{"value":[]',
]


def write_files(base_dir, bodies):
    for path, body in bodies.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_text(
            body if isinstance(body, str) else json.dumps(body)
        )
    return str(base_dir)


def frame(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def day(day_number):
    return datetime(2024, 1, 1) + timedelta(days=day_number - 1)


def ring(*vertices):
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def make_catalog(spark, *names, **region_overrides):
    defaults = {
        "bbox": [-10.0, -10.0, 10.0, 10.0],
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 3, 31),
        "event_types": list(schemas.EVENT_TYPES),
    }
    entries = {**{name: {} for name in names}, **region_overrides}
    rows = [
        {"region": name, "name": name, **defaults, **overrides}
        for name, overrides in entries.items()
    ]
    return RegionCatalog(frame(spark, rows, schemas.REGIONS))


def raw_event(
    event_id,
    vessel="v1",
    kind="fishing",
    at=(0.5, 0.5),
    start=1,
    end=None,
    landed=100,
    **other,
):
    """Build a raw event record. ``start``, ``end`` and ``landed`` are day numbers."""
    return {
        "id": event_id,
        "type": kind,
        "start_time": start and f"{day(start).isoformat()}Z",
        "end_time": end and f"{day(end).isoformat()}Z",
        "position": at and {"lon": at[0], "lat": at[1]},
        "vessel": {"id": vessel},
        "event_type": kind,
        "region": "north",
        "landed_at": day(landed),
        **other,
    }


def raw_area(site_id, *polygons, region="north", **other):
    return {
        "region": region,
        "site_id": site_id,
        "name": f"Site {site_id}",
        "geom": list(polygons),
        **other,
    }


def classified_event(event_id, kind="fishing", mpa_id="1", start=1, end=None, **other):
    return {
        "region": "north",
        "event_id": event_id,
        "event_type": kind,
        "start_ts": start and day(start),
        "end_ts": end and day(end),
        "lat": 0.5,
        "lon": 0.5,
        "vessel_id": "v1",
        "mpa_id": mpa_id,
        "proximity_zone": "inside" if mpa_id else "outside",
        **other,
    }


def vessel(vessel_id, *values, region="north"):
    """Build a vessel feature row from values in ``FEATURES`` order. Omitted features default to zero."""
    return {
        "region": region,
        "vessel_id": vessel_id,
        **dict.fromkeys(FEATURES, 0),
        **dict(zip(FEATURES, values)),
    }


def logged_alert(alert_id, region="north", reasons='["Seen."]', **other):
    defaults = {"vessel_id": f"v{alert_id}", "lon": 1.0, "lat": 2.0, "ts": day(1)}
    return {"id": alert_id, "region": region, "reasons": reasons, **defaults, **other}
