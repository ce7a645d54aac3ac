"""Roll up water-use estimates from months to years and from source units to states and counties."""

__version__ = "0.1.0"
