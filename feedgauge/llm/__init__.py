"""Text preparation for language-model training: scoring, filtering, deduplication and packing.

Nothing else in the library depends on this package. All its operators follow these conventions:

- Only the specified input columns are read. A pass-through column is overwritten if an output
  column has the same name.
- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. Every row is counted and gets its own result.
- Empty input produces an empty result with the usual schema.
"""

from feedgauge.operators.replicates import register_module_by_value

register_module_by_value(__name__)
