SELECT * FROM ${project_rename}
