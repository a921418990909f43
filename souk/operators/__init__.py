"""DataFrame operators over the marketplace model.

Modules follow the stages of the work: `quality` (profiling of raw
tables), `curate` (the constraint-checked model), `blocks` (order-grain
reductions shared by every report), `reports` (business reports), `marts`
(dashboard tables), `checks` (validation and reconciliation), `explore`
(exploratory statistics) and `inference` (rank-correlation tests).
"""
