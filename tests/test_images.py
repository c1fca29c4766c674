"""Tests for decoding, downloading and annotating images. The images, URLs, services and model are synthetic."""

import struct
from collections import Counter
from urllib.error import HTTPError, URLError

import pytest

from mediaperf.operators import images
from mediaperf.plans.enrichment.jobs import enrich_videos, score_thumbnail_pixels
from mediaperf.plans.enrichment.queries import thumbnail_pixel_colors
from mediaperf.plans.enrichment.remote import annotate_listed_thumbnails
from tests.compare import (
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.samples import (
    make_bmp,
    color,
    make_envelope,
    fetch,
    record,
    table,
    write_tables,
)

RED = (250, 0, 0)
GREEN = (0, 250, 0)
BLUE = (0, 0, 250)
BLACK = (31, 31, 31)
IMAGE_PIXELS = [[RED, RED, GREEN], [BLUE, BLACK, (224, 31, 5)]]


def build_mean_brightness_model():
    """Build an ONNX model with a single ReduceMean node by encoding its protobuf fields directly."""

    def encode_field(number, value):
        return (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )

    def encode_tensor_info(name, *shape):
        dimensions = b"".join(encode_field(1, encode_field(1, size)) for size in shape)
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1) + encode_field(2, dimensions))
        )

    node = (
        encode_field(1, b"image")
        + encode_field(2, b"score")
        + encode_field(4, b"ReduceMean")
    )
    graph_io = encode_field(
        11, encode_tensor_info(b"image", 1, 3, 4, 6)
    ) + encode_field(12, encode_tensor_info(b"score", 1, 1, 1, 1))
    return (
        encode_field(1, 8)
        + encode_field(7, encode_field(1, node) + encode_field(2, b"mean") + graph_io)
        + encode_field(8, encode_field(2, 13))
    )


def compute_reference_image_stats(content):
    unreadable_stats = {
        "is_readable": False,
        "width": None,
        "height": None,
        "dominant_colors": None,
        "top_share": None,
    }
    if (
        content[:2] != b"BM"
        or len(content) < 54
        or len(content) < int.from_bytes(content[2:6], "little")
    ):
        return unreadable_stats
    offset, _, width, height = struct.unpack_from("<IIii", content, 10)
    stride, height = -(-3 * width // 4) * 4, abs(height)
    pixel_offsets = (
        offset + y * stride + 3 * x for y in range(height) for x in range(width)
    )
    counts = Counter(
        tuple(value // 32 * 32 + 16.0 for value in content[start : start + 3][::-1])
        for start in pixel_offsets
    )
    top_colors = sorted(counts, key=lambda rgb: (-counts[rgb], rgb))[:3]
    values = (
        True,
        width,
        height,
        [color(*rgb) for rgb in top_colors],
        counts[top_colors[0]] / (width * height),
    )
    return dict(zip(unreadable_stats, values))


def test_colors_are_ranked_by_frequency_then_channel():
    expected = [color(240, 16, 16), color(16, 16, 16), color(16, 16, 240)]
    assert images.pixel_colors(make_bmp(IMAGE_PIXELS)) == {
        "width": 3,
        "height": 2,
        "dominant_colors": expected,
        "top_share": 0.5,
    }


def test_results_are_invariant_to_row_order_and_mirroring():
    assert (
        images.decode_bmp(make_bmp(IMAGE_PIXELS, top_down=True)).tolist()
        == images.decode_bmp(make_bmp(IMAGE_PIXELS)).tolist()
    )
    assert images.pixel_colors(
        make_bmp([row[::-1] for row in IMAGE_PIXELS])
    ) == images.pixel_colors(make_bmp(IMAGE_PIXELS))


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"<html>" * 20,
        make_bmp(IMAGE_PIXELS)[:30],
        make_bmp(IMAGE_PIXELS)[:-1],
        make_bmp(IMAGE_PIXELS).replace(b"\x18\0", b"\x20\0"),
    ],
)
def test_decode_bmp_rejects_invalid_or_unsupported_content(content):
    with pytest.raises(images.UnreadableImageError):
        images.decode_bmp(content)


def test_sample_thumbnail_colors_match_reference_implementation(spark, data_dir):
    downloads = fetch_sql_rows(
        data_dir,
        "SELECT fetch_id, content FROM thumbnail_fetches WHERE content IS NOT NULL",
    )
    expected = [
        {"fetch_id": row["fetch_id"], **compute_reference_image_stats(row["content"])}
        for row in downloads
    ]
    assert {row["is_readable"] for row in expected} == {True, False}
    assert_same_rows(collect_rows(thumbnail_pixel_colors(spark, data_dir)), expected)


def test_supports_custom_annotator(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, thumbnail_fetches=[fetch(1, "a", b"four"), fetch(2, "b", None)]
    )
    size_annotator = images.ImageAnnotator(
        lambda content: {"n_bytes": len(content)}, "n_bytes int"
    )
    assert collect_sorted_tuples(
        thumbnail_pixel_colors(spark, input_dir, size_annotator)
    ) == [(1, True, 4)]


def test_pretrained_model_scores_pixels(spark, output):
    pytest.importorskip("onnxruntime")
    half_white_bmp = make_bmp([[(255, 255, 255), (0, 0, 0)]])
    fetches_df = table(
        spark,
        "thumbnail_fetches",
        [fetch(1, "a", half_white_bmp), fetch(2, "b", b""), fetch(3, "c", None)],
    )
    scores = score_thumbnail_pixels(fetches_df, build_mean_brightness_model(), output)
    assert collect_sorted_tuples(scores.read()) == [
        (1, "a", True, 0.5),
        (2, "b", False, None),
    ]


def test_http_download_rejects_local_file_urls():
    with pytest.raises(URLError):
        images.http_download("file:///etc/hostname")


def test_logs_failures_and_retries_only_failed_downloads(spark, output):
    def download_with_failures(url):
        errors = {
            "gone": HTTPError(url, 404, "", {}, None),
            "down": URLError("down"),
            "slow": TimeoutError(),
        }
        if url in errors:
            raise errors[url]
        return url.encode()

    def fake_service(content):
        return {"label_annotations": [{"description": content.decode()}]}

    urls = ["good", "good", "gone", "down", "slow", None]
    envelopes_df = table(
        spark,
        "api_envelopes",
        [make_envelope(1, [record(str(i), url=url) for i, url in enumerate(urls)])],
    )
    log = annotate_listed_thumbnails(
        envelopes_df, fake_service, output, download_with_failures, n_tasks=2
    )
    assert collect_sorted_tuples(
        log.fetches.read(), "image_url", "http_status", "failure"
    ) == [
        ("down", None, "url_error"),
        ("gone", 404, "http_error"),
        ("good", 200, None),
        ("slow", None, "other_error"),
    ]
    enriched = enrich_videos(
        envelopes_df, log.fetches.read(), log.responses.read(), f"{output}/enriched"
    )
    assert collect_sorted_tuples(enriched.records.read(), "id", "analysis.labels") == [
        ("0", ["good"]),
        ("1", ["good"]),
    ]

    log = annotate_listed_thumbnails(
        envelopes_df, fake_service, output, str.encode, n_tasks=2
    )
    assert log.fetches.read().select("fetch_id").distinct().count() == 7
    assert collect_sorted_tuples(log.responses.read(), "image_url") == [
        ("down",),
        ("gone",),
        ("good",),
        ("slow",),
    ]


def test_service_outage_fails_job(spark):
    def failing_service(content):
        raise ConnectionError("service is down")

    fetches_df = table(spark, "thumbnail_fetches", [fetch(1, "a")]).select("content")
    with pytest.raises(Exception, match="service is down"):
        images.annotate_images(
            fetches_df, images.ImageAnnotator(failing_service, "n int")
        ).collect()
