"""End-to-end load pipelines, from source delivery to validated warehouse, and reporting on their run records."""
