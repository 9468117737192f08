"""Extract records from saved pages. Python only locates elements; all business rules are Column expressions."""
