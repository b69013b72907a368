"""Text corpus preparation for language model training: extraction, filtering, deduplication and packing.

The rest of the library does not depend on this package. Unless documented otherwise, each operator:

- Returns one row per input row, including duplicates, and passes null ids through.
- Treats null text as an empty string.
- Reads only the columns it documents. Any pass-through column with the same name as an output
  column is overwritten.
- Writes intermediate results to ``spark.checkpoint.dir``, so it tolerates executor loss.
"""
