"""Food delivery plans: data store migration, order and payment appends, and reports on orders, dishes and users."""
