"""End-to-end pipelines that orchestrate department cleaning and the warehouse build."""
