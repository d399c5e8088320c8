"""Fault injection that crashes a job after its files are written but before they are committed."""

from contextlib import contextmanager
from unittest import mock

from cartcast.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_before_publishing(*parts: str):
    """Raise ``SimulatedCrash`` instead of writing a commit marker whose path contains all of ``parts``."""
    original_write_text = files.write_text

    def write_or_crash(spark, path, text):
        if "/_finished/" in path and all(part in path for part in parts):
            raise SimulatedCrash(path)
        original_write_text(spark, path, text)

    with mock.patch.object(files, "write_text", write_or_crash):
        yield
