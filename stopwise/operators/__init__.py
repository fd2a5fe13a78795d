"""DataFrame transformations.

``lineage``, ``joins``, ``ordered``, ``automata``, ``quantiles``, ``proximity`` and ``graphs`` are general-purpose
building blocks that are robust to key skew. The other modules are the pipeline stages that turn
pings into service metrics.
"""
