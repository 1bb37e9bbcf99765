SELECT StructField.Id AS Id, StructField.Name AS Name, StructField.CurrentDateTime AS CurrentDateTime, timestamp
FROM init_log WHERE StructField.Name = 'Wrong Name'
