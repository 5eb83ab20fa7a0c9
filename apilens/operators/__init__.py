"""DataFrame -> DataFrame transforms: parsing, filters, metrics, windows, store layout, offsets, sketches."""
