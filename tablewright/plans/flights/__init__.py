"""Flight on-time reports: profiles, delays, routes and exports."""
