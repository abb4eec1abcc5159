"""DataFrame-to-DataFrame jobs of the Silver, Gold, semantic, dashboard and analytics layers."""
