"""DataFrame transformations, designed to be chained with `DataFrame.transform`.

There are two common inputs. *Readings* are raw ingested rows, which may be duplicated, late, not
aligned to a slot, and heavily skewed towards one place. A *series*, built by
`readings.build_slot_series`, has one non-negative count per place and 15-minute slot, so at most
96 rows per place and day. Operators may therefore group a series by place, but never raw readings.
"""
