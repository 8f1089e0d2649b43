SELECT * FROM {{accepted_observations}}
