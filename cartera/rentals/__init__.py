"""Property rentals: listings, lease tenure, occupancy and pricing."""
