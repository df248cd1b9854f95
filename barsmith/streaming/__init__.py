"""Restartable streaming ingest over landed quote files, and forecasts of the bars it appends."""

from barsmith.streaming.forecasts import LiveForecasts, stream_forecasts
from barsmith.streaming.ingest import apply_files, initial_state, stream_bars, StreamIngest

__all__ = ["apply_files", "initial_state", "LiveForecasts", "stream_bars", "stream_forecasts", "StreamIngest"]
