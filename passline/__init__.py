"""Footfall analytics for people-counting sensors, built on Spark DataFrames.

The library turns three raw sensor feeds into visitor reports:

* ``counter_readings``: cumulative line-counter readings per sensor;
* ``crossings``: anonymous entry and exit events from door sensors;
* ``detections``: noisy per-frame demographic guesses for tracked people.

Every report is a ``DataFrame -> DataFrame`` function in :mod:`passline.plans`,
composed from the building blocks in :mod:`passline.operators` and
:mod:`passline.functions`. Reading and writing stay at the edges, in
:mod:`passline.sources`; live variants run on Structured Streaming in
:mod:`passline.streaming`.
"""

DEFAULT_TZ = "Asia/Jakarta"

__all__ = ["DEFAULT_TZ"]
