"""The fare-card tables kept current from tap streams.

* ``stage_tap_stream``  - append raw taps of one channel to its staged table.
* ``unified_tap_stream`` - fold tap streams into the unified table and keep the
  three reports of every touched day current.
"""

from tapcube.streaming.taps import (
    read_tap_stream,
    stage_tap_stream,
    unified_tap_stream,
)

__all__ = ["read_tap_stream", "stage_tap_stream", "unified_tap_stream"]
