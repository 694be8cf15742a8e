"""Helpers for the URLs, speech model sizes and file names of requested videos."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The speech model sizes that a user can choose.
MODEL_SIZES = ("tiny", "base", "small", "medium")

_VIDEO_ID_PATTERN = r"(?<=v=|/)[A-Za-z0-9_-]{11}(?![A-Za-z0-9_-])"


def video_key(link: Column) -> Column:
    """Extract the 11-character video ID after ``v=`` or ``/``, which is the same in every URL format."""
    return F.regexp_substr(link, F.lit(_VIDEO_ID_PATTERN))


def is_model_size(size: Column) -> Column:
    """Return whether the value exactly matches one of ``MODEL_SIZES``. Never null."""
    return F.coalesce(size.isin(*MODEL_SIZES), F.lit(False))


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def report_title(audio_path: Column) -> Column:
    """Return the file name with its extension replaced by ``.mp3``. Leading dots do not start an extension."""
    stem = F.regexp_replace(file_name(audio_path), r"(?s)\A(\.*+.+)\.[^.]*\z", "$1")
    return F.concat(stem, F.lit(".mp3"))
