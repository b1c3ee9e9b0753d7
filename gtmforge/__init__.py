"""gtmforge: a PySpark warehouse for replicated sales and marketing CRM data.

``sources`` reads raw replicas and writes warehouse tables, ``operators`` holds
the cleaning, join, window, aggregate and check building blocks, ``functions``
the derived columns, ``plans`` the warehouse model, refresh job, reports and
analyses, and ``streaming`` the incremental and streaming refresh.
"""

__version__ = "0.1.0"
