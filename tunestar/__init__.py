"""tunestar: a Spark-native warehouse for music-streaming activity logs.

The package turns raw listening logs and song metadata into a star schema
(one song-play fact table with user, song, artist and time dimensions),
checks its constraints, and answers analytical questions over it. All work
is expressed as DataFrame plans so that Catalyst and adaptive execution pick
the physical strategy on any cluster size.

Layout:

* ``sources``   - reading tables, parsing JSON log lines and song files.
* ``functions`` - column expressions (epoch conversions, number parsing, text rules).
* ``operators`` - reusable DataFrame operators (dense ids, size-checked joins,
  ordered lag over hot groups, gap sessions, quality checks, sketches, graphs).
* ``plans``     - the warehouse jobs and reports built from those operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
