"""DataFrame operators of the warehouse: cleaning, pricing, staging, SCD2, facts, reports."""
