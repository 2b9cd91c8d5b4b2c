"""DataFrame transformations shared by the reports, models, batch jobs and streaming jobs."""
