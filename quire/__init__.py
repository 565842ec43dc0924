"""quire: a PySpark engine for a bookstore's catalogue, orders and stock.

Every operation takes DataFrames (or a folder of Parquet tables) and returns
DataFrames. Request batches replace interactive input: a point lookup becomes
a join, a constraint becomes a violations table, and an update becomes a
function from old tables to new tables plus one outcome per request.
"""

__version__ = "0.1.0"
