"""Download and annotate images on the executors using pluggable Python functions."""

from __future__ import annotations

import struct
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from typing import Any, NamedTuple
from urllib.error import HTTPError, URLError
from urllib.parse import urlsplit
from urllib.request import urlopen

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fields = Mapping[str, Any]

_BMP_HEADER = "<2s8xIIiiHHI"
_BMP_INFO_SIZE = 40
_BMP_FILE_HEADER_SIZE = 14
_LEVEL_WIDTH = 32
_LEVELS = (256 // _LEVEL_WIDTH,) * 3
_IMAGE_BATCH_SIZE = 256


class UnreadableImageError(ValueError):
    """Raised when an annotator cannot decode the input bytes as an image."""


class ImageAnnotator(NamedTuple):
    """A function that maps image bytes to named fields, and its output schema."""

    annotate: Callable[[bytes], Fields]
    schema: str


def decode_bmp(content: bytes) -> np.ndarray:
    """Decode an uncompressed 24-bit BMP into an RGB array of shape (height, width, 3)."""
    if len(content) < struct.calcsize(_BMP_HEADER):
        raise UnreadableImageError("too short for a BMP header")
    magic, offset, info_size, width, height, planes, bits, compression = (
        struct.unpack_from(_BMP_HEADER, content)
    )
    if (
        (magic, planes, bits, compression) != (b"BM", 1, 24, 0)
        or width <= 0
        or height == 0
    ):
        raise UnreadableImageError("not an uncompressed 24-bit BMP")
    n_rows = abs(height)
    stride = (3 * width + 3) // 4 * 4
    if (
        not _BMP_INFO_SIZE <= info_size <= offset - _BMP_FILE_HEADER_SIZE
        or len(content) < offset + n_rows * stride
    ):
        raise UnreadableImageError("incomplete BMP")
    rows = np.frombuffer(content, np.uint8, n_rows * stride, offset).reshape(
        n_rows, stride
    )
    pixels = rows[:, : 3 * width].reshape(n_rows, width, 3)[:, :, ::-1]
    return pixels[::-1] if height > 0 else pixels


def pixel_colors(content: bytes, n_colors: int = 3) -> Fields:
    """Return a BMP's dimensions and most frequent colors, quantized to eight levels per channel."""
    pixels = decode_bmp(content)
    bin_ids = np.ravel_multi_index(
        tuple((pixels // _LEVEL_WIDTH).reshape(-1, 3).T), _LEVELS
    )
    counts = np.bincount(bin_ids)
    top_bins = [
        bin_id
        for bin_id in np.argsort(-counts, kind="stable")[:n_colors]
        if counts[bin_id]
    ]
    bin_centers = (
        np.column_stack(np.unravel_index(top_bins, _LEVELS)) * _LEVEL_WIDTH
        + _LEVEL_WIDTH / 2
    )
    return {
        "width": pixels.shape[1],
        "height": pixels.shape[0],
        "dominant_colors": [
            dict(zip(("red", "green", "blue"), center))
            for center in bin_centers.tolist()
        ],
        "top_share": float(counts[top_bins[0]] / bin_ids.size),
    }


PIXEL_COLORS = ImageAnnotator(
    pixel_colors,
    "width int, height int, dominant_colors array<struct<red: double, green: double, blue: double>>, top_share double",
)


class OnnxSentimentScorer:
    """Scores images with a pretrained ONNX model, loaded once per task.

    The model must accept one fixed-size image as a (1, 3, height, width) tensor of values in [0, 1].
    Its first output is used as the score.
    """

    def __init__(
        self, model: bytes, decode: Callable[[bytes], np.ndarray] = decode_bmp
    ):
        self.model = model
        self.decode = decode

    def annotator(self) -> ImageAnnotator:
        return ImageAnnotator(self._score, "sentiment_score double")

    @cached_property
    def _session(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model, options, providers=["CPUExecutionProvider"]
        )

    def _score(self, content: bytes) -> Fields:
        pixels = self.decode(content)
        (input_spec,) = self._session.get_inputs()
        rows, cols = (
            np.arange(target) * size // target
            for target, size in zip(input_spec.shape[2:], pixels.shape)
        )
        resized = (
            pixels[np.ix_(rows, cols)].transpose(2, 0, 1)[np.newaxis].astype(np.float32)
            / 255
        )
        return {
            "sentiment_score": self._session.run(None, {input_spec.name: resized})[
                0
            ].item()
        }


def http_download(url: str, timeout_seconds: float = 30) -> bytes:
    """Download an HTTP(S) URL. Listings are untrusted input, so other schemes such as ``file`` are rejected."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise URLError(f"not a web address: {url}")
    with urlopen(url, timeout=timeout_seconds) as response:
        return response.read()


def download_images(
    df: DataFrame, download: Callable[[str], bytes] = http_download
) -> DataFrame:
    """Add ``http_status``, ``failure`` and ``content`` for each ``image_url``. Download errors do not fail the job."""

    def try_download(url: str) -> Fields:
        try:
            return {"http_status": 200, "content": download(url)}
        except Exception as error:
            if isinstance(error, HTTPError):
                return {"http_status": error.code, "failure": "http_error"}
            return {
                "failure": "url_error" if isinstance(error, URLError) else "other_error"
            }

    return _with_computed_columns(
        df,
        "image_url",
        try_download,
        "http_status int, failure string, content binary",
        df.columns,
    )


def annotate_images(
    df: DataFrame, annotator: ImageAnnotator = PIXEL_COLORS
) -> DataFrame:
    """Replace ``content`` with ``is_readable`` and the annotator's output columns.

    Unreadable images get null annotations. Any other error fails the task, so Spark retries it and an
    outage is never stored as an empty result.
    """
    annotate = annotator.annotate

    def try_annotate(content: bytes) -> Fields:
        try:
            return {"is_readable": True, **annotate(content)}
        except UnreadableImageError:
            return {"is_readable": False}

    keep = [name for name in df.columns if name != "content"]
    return _with_computed_columns(
        df, "content", try_annotate, f"is_readable boolean, {annotator.schema}", keep
    )


def _with_computed_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[Any], Fields],
    schema: str,
    keep: list[str],
) -> DataFrame:
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _IMAGE_BATCH_SIZE):
                chunk = batch.slice(start, _IMAGE_BATCH_SIZE)
                computed = pa.RecordBatch.from_pylist(
                    list(map(compute, chunk[input_col].to_pylist())), arrow_schema
                )
                yield pa.record_batch(
                    chunk.select(keep).columns + computed.columns,
                    names=keep + arrow_schema.names,
                )

    return df.mapInArrow(
        process_batches,
        StructType([df.schema[name] for name in keep] + computed_schema.fields),
    )
