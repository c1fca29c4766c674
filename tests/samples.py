"""Builders for small input tables. All rows, including the malformed files, are synthetic test data."""

import json
import math
import random
import struct
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mediaperf.schemas import TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)

# Disable partition coalescing and automatic broadcast joins so small inputs still shuffle across all partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# The non-nullable columns of each table; all others may be null.
REQUIRED_COLUMNS = {
    "api_envelopes": ("file_id", "file_name", "fetched_at"),
    "thumbnail_fetches": ("fetch_id", "image_url", "attempted_at"),
    "annotation_responses": ("response_id", "image_url", "annotated_at"),
    "upload_objects": ("object_id", "object_path", "uploaded_at"),
    "video_docs": ("_id",),
    "flat_metadata": ("_id",),
    "flat_vision": ("_id",),
    "thumbnail_variants": ("variant_id", "video_id", "created_at"),
    "engagement_events": ("event_id", "received_at"),
    "run_log": (
        "entry_id",
        "batch_id",
        "run_id",
        "model",
        "kind",
        "entry_name",
        "logged_at",
    ),
    "run_predictions": ("run_id", "batch_id", "model", "_id", "view_count"),
    "lexicon_terms": ("lexicon",),
}


def timestamp_at(seconds):
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(output_dir, **rows_by_table):
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def color(red, green, blue):
    return {"red": red, "green": green, "blue": blue}


def record(video_id, views="100", likes="10", comments="5", url=None, **snippet):
    return {
        "id": video_id,
        "snippet": {"thumbnails": {"high": {"url": url}}, **snippet},
        "statistics": {
            "viewCount": views,
            "likeCount": likes,
            "commentCount": comments,
        },
    }


def analysis(labels=(), text="No text detected", num_faces=0, colors=()):
    return {
        "labels": labels if labels is None else list(labels),
        "text": text,
        "num_faces": num_faces,
        "dominant_colors": colors if colors is None else list(colors),
    }


def make_document(document_id, video_id=None, labels=(), colors=(), **fields):
    return {
        "_id": document_id,
        **record(video_id, **fields),
        "analysis": analysis(labels, colors=colors),
    }


def make_envelope(file_id, items=None, body=None, seconds=0):
    body = body if items is None else json.dumps({"items": items})
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.json",
        "fetched_at": timestamp_at(seconds),
        "body": body,
    }


def make_upload(object_id, records=None, body=None, seconds=0):
    body = body if records is None else json.dumps(records)
    return {
        "object_id": object_id,
        "object_path": f"{object_id}.json",
        "uploaded_at": timestamp_at(seconds),
        "body": body,
    }


def fetch(fetch_id, url, content=b"image", **fields):
    return {
        "fetch_id": fetch_id,
        "image_url": url,
        "attempted_at": START_TIME,
        "content": content,
        **fields,
    }


def make_response(response_id, url, labels=(), failed=False, **fields):
    return {
        "response_id": response_id,
        "image_url": url,
        "annotated_at": START_TIME,
        "label_annotations": (
            None if failed else [{"description": label} for label in labels]
        ),
        "service_error": {"code": 8, "message": "quota"} if failed else None,
        **fields,
    }


def make_event(
    event_id,
    event_type,
    seconds=0,
    video="v",
    viewer=1,
    variant=None,
    delay=1,
    watch=None,
):
    return {
        "event_id": event_id,
        "event_time": timestamp_at(seconds),
        "received_at": timestamp_at((seconds or 0) + delay),
        "video_id": video,
        "variant_id": variant,
        "viewer_id": viewer,
        "event_type": event_type,
        "watch_seconds": watch,
    }


def make_bmp(rows, top_down=False):
    """Encode rows of RGB pixels as a 24-bit BMP, with padding bytes that decoders must not read as pixels."""
    width, height = len(rows[0]), len(rows)
    scanlines = [
        bytes(value for pixel in row for value in reversed(pixel))
        + b"\xff" * (-3 * width % 4)
        for row in rows
    ]
    pixels = b"".join(scanlines if top_down else reversed(scanlines))
    info_header = struct.pack(
        "<IiiHHIIiiII",
        40,
        width,
        -height if top_down else height,
        1,
        24,
        0,
        len(pixels),
        0,
        0,
        0,
        0,
    )
    return (
        struct.pack("<2sIHHI", b"BM", 54 + len(pixels), 0, 0, 54) + info_header + pixels
    )


def make_edge_case_tables(seed=7):
    """Build small tables dominated by nulls, ties, duplicates, malformed values and hot keys."""
    rng = random.Random(seed)
    pick = rng.choice
    video_ids = [
        None,
        "",
        "hot",
        "hot",
        "hot",
        "Hot",
        " hot",
        "é",
        "😀",
        *(f"v{i}" for i in range(25)),
    ]
    urls = [None, "", "no-scheme", "HTTP://Host.Example", "a://b://c/d"]
    urls += [f"https://img.example/{i}" for i in range(8)]
    counts = [
        None,
        "",
        "nan",
        "None",
        "inf",
        "-Infinity",
        "1,204",
        "12d",
        "\t5",
        "5\n",
        "0x10",
        "٣",
        "-1",
        "0",
        "-0",
    ]
    counts += [
        " 12 ",
        "12.0",
        "1.20e+03",
        "+7",
        "7",
        "7",
        *(str(rng.randrange(5_000)) for _ in range(30)),
    ]
    labels = [
        "Smile",
        "smile",
        " Smile ",
        "Infrared",
        "Red toy",
        "Interactive technology",
        "Screenshot",
        "Sky",
        "Sky",
    ]
    labels += [
        "Mobile phone",
        "",
        " ",
        "Café",
        "CAFÉ",
        "Cafe",
        "C++ code",
        "100% red",
        "red2",
        "éred",
    ]
    labels += ["寿司", 'a"b\\']
    texts = [
        None,
        "",
        "No text detected",
        "no text detected",
        "NEW!\nnew Über 24h",
        "新作_new",
        "😀 !!",
        "don't",
    ]
    dates = [
        None,
        "",
        "unknown",
        "2023-02-30T10:00:00Z",
        "2024-02-29T23:59:59Z",
        "2024-05-01T24:00:00Z",
    ]
    dates += [
        "2024-5-01T12:00:00Z",
        "2024-05-01T12:00:00Z ",
        "2024-05-01T12:00:00Z",
        "0000-00-00T00:00:00Z",
    ]
    rgb_values = [None, -1.0, 0.0, 0.0, 63.5, 64.0, 128.0, 200.0, 255.0, 255.0, 256.0]
    numbers = [None, math.nan, math.inf, -3.0, 0.0, 2.0, 2.0, 2.5, 10.0, 70.0, 3e9]

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_list(factory, max_size):
        return maybe_null(
            [
                None if rng.random() < 0.02 else factory()
                for _ in range(rng.randrange(max_size + 1))
            ]
        )

    def random_color():
        return color(pick(rgb_values), pick(rgb_values), pick(rgb_values))

    def random_analysis():
        face_counts = [None, -1, 0, 1, 2, 9]
        return maybe_null(
            analysis(
                random_list(lambda: pick(labels), 6),
                pick(texts),
                pick(face_counts),
                random_list(random_color, 3),
            )
        )

    def random_record():
        fields = record(
            pick(video_ids + [f"new{rng.randrange(60)}"] * 10),
            *(pick(counts) for _ in range(3)),
            url=pick(urls),
            channelId=pick([None, "big", "big", "small", ""]),
            categoryId=pick([None, "1", "1", "2"]),
            publishedAt=pick(dates),
            title=pick(texts + ['{"id": "inside a title"}']),
            tags=random_list(lambda: pick(labels), 2),
        )
        return {name: maybe_null(value) for name, value in fields.items()}

    def random_upload_record():
        extra = pick(
            [
                {},
                {"extra": {}},
                {"extra": {"deep": {"n": 1.5}}},
                {"extra": {"deep": True}},
                {"extra": [1]},
            ]
        )
        return {**random_record(), "analysis": random_analysis(), **extra}

    def random_fetch(fetch_id):
        url, content = pick(urls[1:-1]), pick([None, b""])
        return fetch(
            fetch_id,
            url,
            content,
            failure=pick([None, "http_error"]),
            http_status=pick([None, 404]),
        )

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 10

    malformed_bodies = [
        None,
        "",
        " ",
        "<html>",
        '{"items": [{"id": "cut',
        "[{'id': 'v1'}]",
        '{"items": []} tail',
    ]
    malformed_bodies += ["null", "0", "[]"]
    malformed_bodies += [
        '{"items": null}',
        '{"items": {"id": "v1"}}',
        '{"items": []}',
        '{"items": []}',
        '[{"items": [{}]}]',
    ]
    malformed_bodies += [
        '{"items": [null, 5, "x", [], {}]}',
        '[null, 5, "{\\"id\\": \\"v1\\"}", {"id": "v1"}]',
        '"text"',
    ]
    label_texts = [
        None,
        "nan",
        "None",
        "[]",
        "['Smile']",
        '["Smile", "Toy',
        '[7, "Smile"]',
        '[null, "Smile"]',
        "{}",
    ]
    label_texts += [
        '[{"a": "Smile"}]',
        '["Smile"] tail',
        '["\\u0053mile", "a\\"b"]',
        ' [ "Technology" , "red" ] ',
    ]
    color_texts = [
        None,
        "nan",
        "[]",
        "[1]",
        "[null]",
        '[{"red": 1}, {}]',
        '{"red": 1}',
        "[{'red': 1}]",
        '[{"red": 1.5',
    ]
    exported_texts = [None, "nan", "None", "NaN", "", "x"]
    terms = [
        None,
        "",
        " ",
        "%",
        "_",
        ".",
        "c++",
        " SMILE ",
        "café",
        "寿",
        "e",
        "red",
        "red toy",
        "active tech",
    ]
    runs = [
        (batch, f"run{batch}{model}", model) for batch in range(4) for model in "abc"
    ]
    entries = [
        ("metric", "r2"),
        ("metric", "R2"),
        ("metric", "mae"),
        ("param", "r2"),
        ("param", "depth"),
        ("tag", "x"),
    ]
    return {
        "video_docs": [
            *(
                {"_id": f"{i:024x}", **random_record(), "analysis": random_analysis()}
                for i in range(400)
            ),
            *(
                make_document(
                    f"dull{i}",
                    f"dull{i}",
                    ["Screenshot"],
                    views=str(i // 3),
                    channelId="ties",
                )
                for i in range(14)
            ),
        ],
        "api_envelopes": [
            make_envelope(
                i, [random_record() for _ in range(6)], seconds=pick([0, 0, 9])
            )
            for i in range(20)
        ]
        + [
            make_envelope(100 + i, body=body) for i, body in enumerate(malformed_bodies)
        ],
        "upload_objects": [
            *(
                make_upload(
                    i,
                    [random_upload_record() for _ in range(5)],
                    seconds=pick([0, 0, 9e4]),
                )
                for i in range(20)
            ),
            make_upload(50, random_upload_record()),
            *(
                make_upload(100 + i, body=body)
                for i, body in enumerate(malformed_bodies)
            ),
        ],
        "thumbnail_fetches": [random_fetch(i) for i in range(30)],
        "annotation_responses": [
            make_response(
                i,
                pick(urls[2:]),
                random_list(lambda: pick(labels), 4) or [],
                failed=rng.random() < 0.4,
                text_annotations=random_list(lambda: {"description": pick(texts)}, 2),
                face_annotations=random_list(dict, 3),
                image_properties_annotation=maybe_null(
                    {
                        "dominant_colors": maybe_null(
                            {
                                "colors": random_list(
                                    lambda: {"color": maybe_null(random_color())}, 5
                                )
                            }
                        )
                    }
                ),
            )
            for i in range(22)
        ],
        "flat_metadata": with_duplicates(
            [
                {
                    "_id": f"d{i}",
                    **{
                        name: pick(exported_texts)
                        for name in ("video_id", "category_id", "title")
                    },
                    "made_for_kids": pick([None, "True", "False", "true", "nan"]),
                    **{
                        name: pick(counts)
                        for name in ("view_count", "like_count", "comment_count")
                    },
                }
                for i in range(150)
            ]
        ),
        "flat_vision": with_duplicates(
            [
                {
                    "_id": f"d{i}",
                    "overlay_text": pick([*texts, "nan"]),
                    "labels_json": pick(
                        label_texts + [json.dumps(rng.sample(labels, 3))] * 5
                    ),
                    "num_faces": pick(numbers),
                    "colors_json": pick(color_texts),
                }
                for i in range(10, 160)
            ]
        ),
        "thumbnail_variants": [
            {
                "variant_id": i,
                "video_id": pick(video_ids[1:12]),
                "created_at": START_TIME,
                "analysis": random_analysis(),
            }
            for i in range(40)
        ],
        "engagement_events": with_duplicates(
            [
                make_event(
                    i,
                    pick(
                        [
                            None,
                            "VIEW",
                            "like",
                            "comment",
                            "view",
                            "view",
                            "click",
                            "click",
                            *["impression"] * 3,
                        ]
                    ),
                    maybe_null(
                        pick(
                            [
                                -0.5,
                                0,
                                0,
                                599.5,
                                600,
                                600.001,
                                3_600,
                                86_399,
                                86_400,
                                86_999,
                                200_000,
                            ]
                        )
                    ),
                    pick(video_ids),
                    pick([None, 1, 1, 2]),
                    pick([None, rng.randrange(45)]),
                    pick([-60, 1, 3_600, 3_600.001, 250_000]),
                    pick(numbers),
                )
                for i in range(1_500)
            ]
        ),
        "run_log": with_duplicates(
            [
                {
                    "entry_id": i,
                    **dict(
                        zip(
                            ("batch_id", "run_id", "model", "kind", "entry_name"),
                            pick(runs) + pick(entries),
                        )
                    ),
                    "entry_value": pick(
                        [None, "nan", "-inf", "0.5", "0.5", " 0.50 ", "-2", "0.9"]
                    ),
                    "logged_at": START_TIME,
                }
                for i in range(110)
            ]
        ),
        "run_predictions": with_duplicates(
            [
                {
                    "run_id": run_id,
                    "batch_id": batch,
                    "model": model,
                    "_id": f"d{i}",
                    "view_count": pick(numbers[1:-1]) if batch else 5.0,
                    "prediction": None if run_id == "run1a" else pick(numbers[:-1]),
                }
                for batch, run_id, model in runs
                for i in rng.sample(range(140, 143 + 15 * batch), 2 + 12 * batch)
            ]
        ),
        "lexicon_terms": [
            {
                "lexicon": pick("xy"),
                "term": term,
                "polarity": pick([1, 1, -1, -1, 0, None]),
            }
            for term in terms * 3
        ],
    }


def make_null_filled_tables():
    """Build tables in which every nullable column contains only nulls."""
    return {
        name: [
            {column: row[column] for column in REQUIRED_COLUMNS[name]} for row in rows
        ]
        for name, rows in make_edge_case_tables().items()
    }
