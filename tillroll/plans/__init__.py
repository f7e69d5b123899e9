"""The five-stage batch pipeline: load, clean, enrich, analyse and export.

Stages exchange data through tables in a shared output directory, so each can run independently.
"""
