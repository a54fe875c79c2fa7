"""Generic DataFrame operators; they know nothing about clinics and never write."""
