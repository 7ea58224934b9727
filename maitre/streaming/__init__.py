"""Streaming jobs that incrementally update warehouse tables as files arrive.

Late data is never dropped, so there are no watermarks. Each module has a ``*_stream`` function that
takes any streaming DataFrame, and a ``stream_*`` job that processes all available files and stops.
"""
