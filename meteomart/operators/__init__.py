"""DataFrame-to-DataFrame operators over the landed tables and lake layers."""
