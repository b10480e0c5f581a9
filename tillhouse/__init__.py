"""Loads retail store and sales deliveries into a warehouse and reports on them, on Spark."""
