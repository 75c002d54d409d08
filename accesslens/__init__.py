"""accesslens: Spark jobs for load-balancer access logs.

Raw log lines become a parsed request store; sessions, visitor reports,
per-minute load series, data-quality checks and linear models are built on
top of it with Spark's DataFrame API and Spark ML.
"""

__version__ = "0.1.0"
