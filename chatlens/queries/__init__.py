"""Built-in jobs over a data folder. Every public function takes (spark, inputs).

`inputs` is the folder path, or an InputSelection that can also specify shard lists, stored scores,
a language or a category. The job descriptions assume the defaults, English and hate.

Jobs only wire the folder's tables (see chatlens.queries.dataset) to the operators. Jobs that
write tables also take an output_dir, which defaults to scratch space. The sql folder contains
DuckDB reference queries for most jobs, which the tests compare against.
"""
