"""Operations of a training-data pipeline: deduplication, quality, extraction, decontamination, mixing and packing.

Each module holds one operator with its own DataFrame interface. ``queries`` applies them to the tables of a
data folder.
"""
