"""starmart: turn nested JSON documents into a validated star schema and a browsable summary mart.

Everything is expressed with the Spark DataFrame API so that Catalyst plans the work and it scales
out with the cluster. The countries pipeline (documents -> countries, currencies, languages and
their bridges -> ``countries_summary``) is one configuration of the generic operators in
:mod:`starmart.operators`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
