"""DuckDB reference queries for the plans in :mod:`lagcast.plans.cameras` that need no image processing."""

IS_USABLE = """width >= 2 AND height > 0 AND channels > 0
    AND octet_length(pixels) = CAST(width AS HUGEINT) * height * channels"""

_LEFT_EDGE = "CAST(floor(width * CAST(0.17 AS DOUBLE)) AS INT)"
_RIGHT_EDGE = "CAST(floor(width * CAST(0.83 AS DOUBLE)) AS INT)"

COUNTED_FRAMES = f"""
detections AS (SELECT DISTINCT ON (frame_id) * FROM frame_detections),
boxes AS (
    SELECT frame_id, CAST(place - 1 AS INT) AS box_position, class_name, box.*
    FROM (SELECT frame_id, unnest(boxes) AS box, generate_subscripts(boxes, 1) AS place FROM detections)
    LEFT JOIN detector_classes ON detector_classes.class_index = box.class_index
    WHERE box.confidence > CAST(0.1 AS DOUBLE) AND NOT isnan(box.confidence)
),
counted_frames AS (
    SELECT frame_id, camera_id, ts, arrived_at, zone_left, zone_right,
           CAST(count(*) FILTER (class_name = 'Surfer') AS INT) AS surfer_count,
           CAST(count(box_position) AS INT) AS confident_count,
           CAST(count(*) FILTER (class_name = 'Surfer' AND (x1 + x2) / 2 >= zone_left AND (x1 + x2) / 2 < zone_right)
                AS INT) + 0 * zone_left AS zone_count
    FROM (SELECT *, {_LEFT_EDGE} AS zone_left, {_RIGHT_EDGE} AS zone_right FROM detections WHERE boxes IS NOT NULL)
    LEFT JOIN boxes USING (frame_id)
    GROUP BY frame_id, camera_id, ts, arrived_at, zone_left, zone_right
)"""


def _throttle_cte(frames_table: str) -> str:
    """Build CTEs that keep each camera's frames at least five seconds apart, timed from its first frame."""
    return f"""
    successors AS MATERIALIZED (
        SELECT frame_id, row_number() OVER (PARTITION BY camera_id ORDER BY ts, frame_id) AS place,
               min([epoch_us(ts), frame_id]) OVER (
                   PARTITION BY camera_id ORDER BY epoch_us(ts)
                   RANGE BETWEEN 5000000 FOLLOWING AND UNBOUNDED FOLLOWING
               )[2] AS next_id
        FROM {frames_table}
    ),
    kept(frame_id, frame_index) AS (
        SELECT next_id, CAST(0 AS BIGINT) FROM successors WHERE place = 1
        UNION ALL
        SELECT next_id, frame_index + 1 FROM kept JOIN successors USING (frame_id)
    )"""


_USABLE_FRAMES = (
    f"frames AS (SELECT DISTINCT ON (frame_id) * FROM camera_frames WHERE {IS_USABLE})"
)

THROTTLED_FRAMES = f"""
WITH RECURSIVE {_USABLE_FRAMES}, {_throttle_cte("frames")}
SELECT camera_id, frame_index, frame_id, ts, printf('frame_%04d.jpg', frame_index) AS file_name
FROM kept JOIN frames USING (frame_id)
"""

CROPPED_FRAMES = f"""
WITH {_USABLE_FRAMES},
bounded AS (SELECT *, {_LEFT_EDGE} AS x1, {_RIGHT_EDGE} AS x2, unnest(range(height)) AS y FROM frames),
crops AS (
    SELECT frame_id, x1, x2, height,
           unhex(string_agg(hex(pixels[(y * width + x1) * channels + 1 : (y * width + x2) * channels]), '' ORDER BY y))
               AS crop
    FROM bounded GROUP BY frame_id, x1, x2, height
)
SELECT frame_id, x1, 0 AS y1, x2, height AS y2, octet_length(crop) AS crop_bytes, sha256(crop) AS crop_sha256
FROM crops
"""

CONFIDENT_BOXES = f"""
WITH {COUNTED_FRAMES}
SELECT frame_id, box_position, camera_id, class_name, confidence,
       TRY_CAST(trunc(x1) AS INT) AS x1, TRY_CAST(trunc(y1) AS INT) AS y1,
       TRY_CAST(trunc(x2) AS INT) AS x2, TRY_CAST(trunc(y2) AS INT) AS y2,
       class_name || printf(' %.2f', confidence) AS caption
FROM boxes JOIN detections USING (frame_id)
"""

SURFER_COUNTS = f"""
WITH {COUNTED_FRAMES}
SELECT frame_id, d.camera_id, d.ts, surfer_count, confident_count
FROM detections d LEFT JOIN counted_frames USING (frame_id)
"""

SAMPLED_ZONE_COUNTS = f"""
WITH RECURSIVE {COUNTED_FRAMES}, {_throttle_cte("counted_frames")}
SELECT frame_id, camera_id, ts, surfer_count, zone_left, zone_right, zone_count
FROM kept JOIN counted_frames USING (frame_id)
"""
