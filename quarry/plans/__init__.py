"""End-to-end analyses, one module per domain, and the jobs that run them."""
